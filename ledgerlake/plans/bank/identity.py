"""Identity resolution: find customer records that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import lower_trimmed
from ledgerlake.operators.components import find_linked_groups
from ledgerlake.operators.joins import lookup

SSN_DIGITS = 9


def _extract_identifiers(customers: DataFrame) -> DataFrame:
    """Return one row for each complete SSN or plausible email of a customer.

    The two identifier types cannot collide because only emails contain `@`.
    """
    ssn = F.regexp_replace("ssn", "[^0-9]", "")
    email = lower_trimmed("email")
    valid = F.array(
        F.when(F.length(ssn) == SSN_DIGITS, ssn), F.when(email.contains("@"), email)
    )
    return customers.select(
        "customer_id", F.explode(valid).alias("identifier")
    ).dropna()


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Group all customers into connected components linked by a shared SSN or email.

    `group_id` is the group's smallest customer id. Only linked records take part in the iteration.
    """
    members_df = find_linked_groups(
        _extract_identifiers(customers), "customer_id", "identifier"
    )
    sizes_df = members_df.groupBy("group_id").agg(
        (F.count(F.lit(1)) + 1).alias("group_size")
    )
    grouped_df = (
        customers.select("customer_id")
        .join(members_df, "customer_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "customer_id"))
    )
    df = lookup(grouped_df, sizes_df, ["group_id"], row_id="customer_id").fillna(
        {"group_size": 1}
    )
    return df.select("customer_id", "group_id", "group_size")
