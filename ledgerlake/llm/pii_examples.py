"""A small, fully synthetic training set for the PII tagger, for use when no labelled data exists."""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.word_shapes import CUES
from ledgerlake.session import create_report_df

# Template placeholders: 9 = digit, A = uppercase letter, h = hex digit, w = word, W = capitalized
# word. T, S and P are title, street and phone cue words. Braces mark the labelled span.
_PII_TEMPLATES = {
    "email": (
        "{w@w.w}",
        "{w.w@w.w}",
        "{W.W@w.w.w}",
        "{w99@w-w.w}",
        "{w.99@w9.w.w}",
        "{w_w+w@w.w}",
        "{AAAA@AAAA.AAA}",
        "{w [at] w [dot] w}",
        "{w.w (at) w (dot) w}",
        "{w [at] w.w}",
    ),
    "ip": ("{999.999.9.99}", "{99.9.999.999}", "{9.99.99.9}", "{999.99.999.99}"),
    "card": (
        "{9999999999999999}",
        "{999999999999999}",
        "{9999 9999 9999 9999}",
        "{9999-9999-9999-9999}",
        "{9999.9999.9999.9999}",
        "{9999 999999 99999}",
    ),
    "phone": (
        "{+9 (999) 999-9999}",
        "{+99 99 9999 9999}",
        "{+99999999999}",
        "{+9-999-999-9999}",
        "{(999) 999-9999}",
        "{999-999-9999}",
        "{999.999.9999}",
        "P: {9999 999999}",
        "P {999 999 9999}",
        "P {9999999999}",
        "P. {99 99 99 99 99}",
        "P: {9999/9999999}",
    ),
    "ssn": ("{999-99-9999}", "ssn: {999999999}", "ssn {999 99 9999}"),
    "name": (
        "T {W} at",
        "T. {W} w",
        "T {W W} w",
        "T. {W W}.",
        "T. {W A. W},",
        "T {W W-W} w",
    ),
    "address": ("{99 W S}", "{9999 W S},", "{999 W W S}.", "{9 W S}"),
}

# Hard negatives: values that resemble PII.
_NON_PII_TEMPLATES = (
    "9",
    "99",
    "9999",
    "999999",
    "9999999999",
    "99.99",
    "9,999,999",
    "99%",
    "$999.99",
    "+99",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99:99",
    "9999-9999",
    "(9999)",
    "(999)",
    "W 9.9.",
    "W 9.99.9",
    "99 999 9 9999 99",
    "999 999 9999",
    "99 W 9999",
    "9999 W W",
    "W W",
    "999-9-99-999999-9",
    "AA-999999",
    "AAAA9AAA99AAAAAA9AAA",
    "w=hhhhhhhhhhhhhhhhhh",
    'w = "hhhhhhhhhhhhhhhhhhhhhhhhhhhhhhhh"',
    "w://w.w.w/w",
    "w.w",
    "@w",
    "w@w",
    "w at w",
    "W S",
    "w S",
    "S W",
    "S S S S S",
    "T w",
    "P w",
    "P 9999",
    "w dot w",
)

_PROSE_TEMPLATES = (
    *["w"] * 8,
    "w,",
    "w:",
    "w. W",
    "w. W",
    "w. W,",
    "w. W.",
    "W",
    "W.",
    "W. W",
    "W W.",
    "S",
    "S.",
    "S,",
    "A",
    "A.",
    "AAAA!",
    "AAAA.",
    "|",
    "w-w",
    "(w)",
    "at",
)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "A": lambda: rng.choice(string.ascii_uppercase),
        "h": lambda: rng.choice(string.hexdigits[:16]),
        "w": lambda: _word(rng),
        "W": lambda: _word(rng).title(),
        "T": lambda: rng.choice(CUES["title"]).title(),
        "S": lambda: rng.choice(CUES["street"]).title(),
        "P": lambda: rng.choice(CUES["phone"]),
    }
    return "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )


def _sample_prose_templates(rng: random.Random, max_templates: int) -> list[str]:
    return [
        rng.choice(_NON_PII_TEMPLATES if rng.random() < 0.2 else _PROSE_TEMPLATES)
        for _ in range(rng.randint(0, max_templates))
    ]


def generate_example_rows(
    per_form: int = 20, seed: int = 0
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield positive examples with one PII span each, and an equal number of negative examples."""
    rng = random.Random(seed)
    for kind, templates in _PII_TEMPLATES.items():
        for template in templates * per_form:
            annotated = _fill_template(
                " ".join(
                    [
                        *_sample_prose_templates(rng, 4),
                        template,
                        *_sample_prose_templates(rng, 4),
                    ]
                ),
                rng,
            )
            span = (kind, annotated.index("{"), annotated.index("}") - 1)
            yield annotated.replace("{", "").replace("}", ""), [span]
            yield _fill_template(" ".join(_sample_prose_templates(rng, 24)), rng), []


def labelled_examples(spark: SparkSession) -> DataFrame:
    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return create_report_df(spark, generate_example_rows(), schema)
