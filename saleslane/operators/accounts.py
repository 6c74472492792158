"""Accounts tied together by the mail or postal addresses that their profiles share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslane.operators.scans import materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (its smallest node) for every node of ``links`` (``a``, ``b``), however long the chains.

    Two steps alternate until nothing changes.  First every node passes the
    smallest of its neighbours on to its larger neighbours; then it links itself
    and its smaller neighbours to the smallest one.  Links end up as stars, after
    a number of turns that grows with the logarithm of the longest chain.  Each
    step is a grouped minimum and a join on the node.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        passed = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(passed.distinct())
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        below = links.join(smallest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(below.union(smallest).distinct())
        # The links' number and the sum of their hashes tell whether a turn changed any.
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("group"))
    return stars.union(stars.select("group", "group").distinct())


def account_links(profiles: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from every account to the smallest account with the same mail or address, in any snapshot.

    One link per account and value is enough to connect all that share it.
    """
    values = profiles.select(
        "username", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.lower(F.trim(kind)).alias("value")) for kind in ("mail", "address")])).alias("v")
    ).select("username", "v.*").where("value != ''").distinct()
    first = values.groupBy("kind", "value").agg(F.min("username").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return values.join(first, ["kind", "value"]).select(F.col("username").alias("a"), "b")


def linked_customer_accounts(profiles: DataFrame, current: DataFrame, disputes: DataFrame) -> DataFrame:
    """One row per account that shares an address with others: its group, the group's size and its fraudulent sales."""
    members = materialize(connected_groups(account_links(profiles)))
    fraud = disputes.where("is_fraud").select("transactionId").distinct()
    per_buyer = current.join(fraud, "transactionId", "left_semi").groupBy(F.col("customerId").alias("node")).agg(F.count(F.lit(1)).alias("n"))
    groups = members.join(per_buyer, "node", "left").groupBy("group").agg(
        F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("n"), F.lit(0)).alias("fraud_sales")
    )
    return members.join(groups, "group").select(F.col("node").alias("username"), F.col("group").alias("group_id"), "accounts", "fraud_sales")


# Reference SQL (DuckDB) over ``customer_profiles``, ``disputes`` and ``current_transactions``.
LINKED_CUSTOMER_ACCOUNTS_SQL = """
with recursive v as (
  select distinct username, 'm' || lower(trim(mail, ' ')) as value from customer_profiles where trim(mail, ' ') != ''
  union select distinct username, 'a' || lower(trim(address, ' ')) from customer_profiles where trim(address, ' ') != ''),
links as (select distinct x.username as a, y.username as b from v x join v y using (value) where x.username != y.username),
reach as (select a, b from links union select reach.a, links.b from reach join links on reach.b = links.a),
groups as (select a as username, min(least(a, b)) as group_id from reach group by a),
fraud as (select customerId, count(*) as n from current_transactions
          where transactionId in (select transactionId from disputes where is_fraud) group by 1),
totals as (select group_id, count(*) as accounts, coalesce(sum(n), 0)::bigint as fraud_sales
           from groups left join fraud on customerId = username group by 1)
select username, group_id, accounts, fraud_sales from groups join totals using (group_id)
"""
