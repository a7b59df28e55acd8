"""What each document filter removes, for every order in which the filters could run.

Every filter has one stored table with the ids of the rows that fail it. A left
anti-join with such a table gives the rows that survive the filter, a left semi-join
the rows that fail it. What survives a prefix of an order depends only on which
filters the prefix holds, so ``k`` filters need the survivors of ``2**k`` sets, not
of ``k!`` orders; one anti-join per filter yields them all. Removals, redundancies
and label losses of every order are differences of these counts.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessella.session import work_dir

MAX_FILTERS = 7  # the report lists every order of the filters
COUNTS = ("n", "good", "toxic")


def words(text: Column) -> Column:
    """The runs of characters other than space and the control characters 9-13."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def text_checks(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails a filter that looks at the text alone."""
    found = words(text)
    return {
        "A": F.size(found) < 200,  # short
        "B": 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),  # repetitive
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),  # capitals
        "D": text.rlike("[#$%&*|]"),  # markup
    }


def store_failures(documents: DataFrame, key: str = "doc_id", copies: str = "E") -> dict[str, DataFrame]:
    """One stored table of failing ids per filter: ``text_checks``, and ``copies`` for
    every text that is identical to the text of a smaller id.

    Null texts count as empty. Texts are read once; a group of copies of any size costs
    one row per task in the shuffle that finds its first id. Rows without an id are left out.
    """
    folder = work_dir(documents.sparkSession, "failures")
    text = F.coalesce("text", F.lit(""))
    checks = text_checks(text)
    failed = F.array_compact(F.array(*(F.when(check, F.lit(name)) for name, check in checks.items())))
    checked = os.path.join(folder, "checked")
    (documents.where(F.col(key).isNotNull())
     .select(F.col(key).alias("id"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")).write.parquet(checked))
    rows = documents.sparkSession.read.parquet(checked)
    first = rows.groupBy("digest").agg(F.min("id").alias("id"))
    later = rows.select("digest", "id").join(first, ["digest", "id"], "left_anti")
    tables = os.path.join(folder, "ids")
    (rows.select("id", F.explode("failed").alias("filter"))
     .unionByName(later.select("id", F.lit(copies).alias("filter")))
     .write.partitionBy("filter").parquet(tables))
    ids = documents.sparkSession.read.schema("id " + dict(rows.dtypes)["id"] + ", filter string").parquet(tables)
    return {name: ids.where(F.col("filter") == name).select("id") for name in (*checks, copies)}


def _survivors(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """Every row once per set of filters that it survives; ``applied`` has one bit per filter."""
    out = rows.withColumn("applied", F.lit(0))
    for k, ids in enumerate(failing.values()):
        tried = out.withColumn("now", F.explode(F.array(F.lit(0), F.lit(1 << k))))
        failed = ids.select(F.col("id").alias("failed_id"))
        out = (tried.join(failed, (F.col("id") == F.col("failed_id")) & (F.col("now") > 0), "left_anti")
               .withColumn("applied", F.col("applied") + F.col("now")).drop("now"))
    return out


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]


def audit_filters(documents: DataFrame, failing: Mapping[str, DataFrame], labels: DataFrame,
                  key: str = "doc_id", part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step of the order.

    ``failing`` maps the name of each filter to the ids that fail it. ``kept`` and
    ``removed`` count the rows of the part after and at this step, ``redundant`` those
    that fail its filter but went earlier, ``unique_fails`` those that fail no other
    filter. ``good_lost`` and ``toxic_lost`` are the removed rows that ``labels`` marks
    with ``quality`` 1 and ``toxic`` 1; unlabelled rows are neither. ``shapley`` is what
    the filter removes summed over all orders.

    A null part counts as the empty string. Rows without an id are left out; rows that
    share an id are counted each and fail together. An empty table gives no rows.
    """
    names = list(failing)
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters can be audited")
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = (documents.where(F.col(key).isNotNull())
            .select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"))
            .join(marks, "id", "left").fillna(0, ["good", "toxic"]))

    survivors = _survivors(rows, failing).groupBy("part", "applied").agg(*_counts())
    left = survivors.groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("applied", F.struct(*COUNTS)))).alias("left"))  # at most 2**k entries
    failed = None
    for name, ids in failing.items():
        own = rows.join(ids, "id", "left_semi").groupBy("part").agg(F.count(F.lit(1)).alias("fails")).withColumn("filter", F.lit(name))
        failed = own if failed is None else failed.unionByName(own)

    everything = (1 << len(names)) - 1
    count = lambda applied, what: F.coalesce(F.col("left")[applied][what], F.lit(0))
    bit, before = F.col("bit"), F.col("before")
    steps = (left.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(everything))))
             .select("*", F.explode(F.array(*(F.struct(F.lit(n).alias("filter"), F.lit(1 << k).alias("bit")) for k, n in enumerate(names)))).alias("of"))
             .select("part", "left", "before", "of.*").where(before.bitwiseAND(bit) == 0))
    lost = {what: count(before, what) - count(before + bit, what) for what in COUNTS}
    orders_with = F.element_at(F.array(*(F.lit(factorial(k) * factorial(len(names) - 1 - k)) for k in range(len(names)))), F.bit_count("before") + 1)
    steps = steps.join(failed, ["part", "filter"], "left").select(
        "part", "filter", "before", count(before + bit, "n").alias("kept"), lost["n"].alias("removed"),
        (F.coalesce("fails", F.lit(0)) - lost["n"]).alias("redundant"),
        (count(everything - bit, "n") - count(F.lit(everything), "n")).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"),
        F.sum(lost["n"] * orders_with).over(Window.partitionBy("part", "filter")).alias("shapley"))

    bits = {name: 1 << k for k, name in enumerate(names)}
    orders = [("".join(order), step + 1, order[step], sum(bits[n] for n in order[:step]))
              for order in permutations(names) for step in range(len(names))]
    listed = documents.sparkSession.createDataFrame(orders, "filter_order string, step int, filter string, before int")
    return steps.join(F.broadcast(listed), ["filter", "before"]).select(
        "part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
