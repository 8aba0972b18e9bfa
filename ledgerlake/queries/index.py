"""Registry of built-in queries, keyed by name."""

import inspect

from ledgerlake.queries import (
    gold,
    governance,
    insights,
    operations,
    quality,
    shop,
    silver,
    streams,
)

QUERIES = {
    name: query
    for module in (
        silver,
        gold,
        insights,
        governance,
        quality,
        streams,
        shop,
        operations,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
