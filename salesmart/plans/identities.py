"""Which web shop accounts belong to the same customer.

Accounts are linked when their names differ by at most one character and they
share an e-mail address or a postal code.  Names are never compared with each
other: every name stands under one key per place at which a character could be
added or taken away.  Two names share a key exactly when one edit turns one
into the other, so all accounts under a key are linked, and linking each to the
first of them is enough.  A key and contact hold at most one name per character
of the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import connected_components
from salesmart.plans.catalogue import clean_spaces


def _edit_keys(name: Column) -> Column:
    """The name with each character taken out, and with a gap at each place, as (place, rest)."""
    key = lambda at, rest: F.struct(at.alias("place"), rest.alias("rest"))
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda at: key(at, F.concat(
        F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name)))))
    gaps = F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda at: key(at, name))
    return F.array_distinct(F.concat(without, gaps))


def customer_identity_groups(accounts: DataFrame) -> DataFrame:
    """``account_id``, the smallest account id of the same customer, and how many accounts that customer has.

    Case and extra spaces do not matter; missing and empty values match nothing.
    """
    name = clean_spaces(F.lower("customer_name"))
    contact = F.inline(F.array(
        F.struct(F.lit("email").alias("kind"), F.trim(F.lower("email")).alias("contact")),
        F.struct(F.lit("postal_code").alias("kind"), F.col("postal_code").alias("contact"))))
    known = accounts.select("account_id", name.alias("name"), contact).where("name <> '' and contact <> ''")
    # Accounts that agree in name and contact are one before keys are made.
    first = known.groupBy("name", "kind", "contact").agg(F.min("account_id").alias("first"))
    agreeing = known.join(first, ["name", "kind", "contact"]).select(F.col("first").alias("a"), F.col("account_id").alias("b"))
    keyed = first.select("kind", "contact", "first", F.explode(_edit_keys(F.col("name"))).alias("key"))
    heads = keyed.groupBy("kind", "contact", "key").agg(F.min("first").alias("head"), F.collect_set("first").alias("members"))
    similar = heads.where(F.size("members") > 1).select(F.col("head").alias("a"), F.explode("members").alias("b"))
    groups = connected_components(agreeing.unionByName(similar).where("a <> b").distinct())
    placed = accounts.select("account_id").join(groups.withColumnRenamed("node", "account_id"), "account_id", "left").select(
        "account_id", F.coalesce("component", "account_id").alias("identity_id"))
    return placed.join(placed.groupBy("identity_id").agg(F.count(F.lit(1)).alias("accounts")), "identity_id").select(
        "account_id", "identity_id", "accounts")


CUSTOMER_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE clean AS (
    SELECT account_id, nullif(trim(regexp_replace(lower(customer_name), ' +', ' ', 'g'), ' '), '') AS name,
           nullif(trim(lower(email), ' '), '') AS email, nullif(postal_code, '') AS postal_code
    FROM customer_accounts
),
links AS (
    SELECT a.account_id AS a, b.account_id AS b
    FROM clean a JOIN clean b ON (a.email = b.email OR a.postal_code = b.postal_code) AND levenshtein(a.name, b.name) <= 1
),
reached AS (
    SELECT account_id, account_id AS other FROM clean
    UNION
    SELECT account_id, b FROM reached JOIN links ON other = a
)
SELECT account_id, min(other) AS identity_id, count(*) AS accounts FROM reached GROUP BY account_id
"""
