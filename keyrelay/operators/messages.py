"""Transaction statistics over decoded alert messages.

Two families with different semantics:

* **Per record** (``message_transaction_stats``, ``message_alert_stats``):
  one output row per input record, lists in payload order, NULL ids kept,
  an empty array giving ``[]`` and 0 and a NULL array NULL.  These are plain
  projections: no shuffle, and they work unchanged on a stream.
* **Regrouped** (``transactions_by_*``, ``pair_multiplicity``, ranks): the
  relationship elements are exploded and regrouped across records, NULL ids
  left out of lists and counts, lists compared as multisets.

Any alert may be hot (one holds several percent of all relationships), so no
regrouping collects raw elements per alert.  Elements are first counted per
(group, transaction) pair, which Spark combines map-side before the shuffle;
lists are then rebuilt from the pair counts.  Rank and dense rank within an
alert are computed from the same pair counts with a distributed prefix sum,
so a hot alert is spread over as many tasks as its pairs need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrelay.operators.case_stats import columns_to_map, relationship_size
from keyrelay.operators.components import connected_components
from keyrelay.sources.workspace import materialize

ALERTED = "value.fcAlertedTransaction"
RELATED = "value.fcAlertTransactionRelationship"

# Label of the one-entry map that wraps each pair's statistics.
PAIR_MESSAGE_LABEL = "alertId_transactionId"

# Per-record statistics ---------------------------------------------------------

def message_transaction_stats(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per record: message id, alerted transaction ids in order, and their count."""
    arr = F.col(ALERTED)
    return messages.select(
        *(extra or []),
        F.col("key.id").alias("kafka_message_id"),
        arr.getField("transactionId").alias("transactions"),
        F.array_size(arr).alias("txn_count"),
    )


def message_alert_stats(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per record: the first relationship's alert id labels all its transactions."""
    arr = F.col(RELATED)
    return messages.select(
        *(extra or []),
        F.get(arr, 0).getField("alertId").alias("alert_id"),
        arr.getField("transactionId").alias("transactions"),
        F.array_size(arr).alias("txn_count"),
    )


def alert_message_stats(messages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per record: a map of message id, first alert id and both array sizes (plus ``extra``)."""
    sizes = [relationship_size(F.col(a)) for a in (ALERTED, RELATED)]
    return messages.select(*(extra or []), columns_to_map([
        ("MESSAGE_ID", F.col("key.id")), ("ALERT_ID", F.get(RELATED, 0).getField("alertId")),
        ("ALERTED_TRANSACTION_SIZE", sizes[0]), ("TRANSACTION_RELATIONSHIP_SIZE", sizes[1]),
    ]).alias("stats"), F.lit(None).cast("string").alias("correlation_Id"))


def linked_alerts(messages: DataFrame) -> DataFrame:
    """``alertId, group_id, alerts, transactions``: alerts connected by shared transactions.

    A group is named after its smallest alert id.  Every alert of a transaction
    is linked to the transaction's smallest alert, so a transaction with many
    alerts costs one link each, not one per pair.  NULL ids link nothing.
    """
    pairs = materialize(explode_relationships(messages).filter(F.col("alertId").isNotNull())
                        .select("alertId", "transactionId").distinct(), "alert_pairs")
    hubs = materialize(pairs.filter(F.col("transactionId").isNotNull()).groupBy("transactionId")
                       .agg(F.min("alertId").alias("hub")), "transaction_hubs")
    roots = connected_components(
        pairs.join(hubs, "transactionId").select("alertId", "hub").distinct())
    rooted = pairs.select("alertId").distinct().join(
        roots, F.col("alertId") == F.col("node"), "left").select(
        "alertId", F.coalesce("root", "alertId").alias("group_id"))
    rooted = materialize(rooted, "rooted_alerts")
    shared = (hubs.join(rooted, F.col("hub") == F.col("alertId")).groupBy("group_id")
              .agg(F.count("*").alias("transactions")))
    groups = rooted.groupBy("group_id").agg(F.count("*").alias("alerts")).join(
        shared, "group_id", "left").fillna(0, ["transactions"])
    return rooted.join(groups, "group_id").select("alertId", "group_id", "alerts", "transactions")


def alert_array_mismatches(messages: DataFrame) -> DataFrame:
    """Records whose alerted list and relationship list differ as multisets.

    Both id lists are sorted (NULLs first) and compared null-safely; a record
    where exactly one array is NULL also mismatches.  Row-local, no shuffle.
    """
    a, r = F.col(ALERTED), F.col(RELATED)
    a_ids = F.sort_array(a.getField("transactionId"))
    r_ids = F.sort_array(r.getField("transactionId"))
    one_null = a.isNull() != r.isNull()
    both = a.isNotNull() & r.isNotNull()
    differs = one_null | (both & ~a_ids.eqNullSafe(r_ids))
    return messages.filter(differs).select(
        F.col("key.id").alias("kafka_message_id"), "topic", "partition", "offset",
        F.array_size(a).alias("alerted_count"), F.array_size(r).alias("related_count"),
    )


# Exploded elements -------------------------------------------------------------

def explode_relationships(messages: DataFrame) -> DataFrame:
    """One row per relationship element with its 0-based position; NULL and
    empty arrays give none."""
    return (messages
            .select(F.col("key.id").alias("message_id"), F.posexplode(RELATED))
            .select("message_id", F.col("pos").cast("int").alias("position"),
                    F.col("col.alertId").alias("alertId"),
                    F.col("col.transactionId").alias("transactionId")))


def explode_alerted(messages: DataFrame) -> DataFrame:
    return (messages
            .select(F.col("key.id").alias("kafka_message_id"),
                    F.explode(F.col(ALERTED).getField("transactionId")).alias("transactionId")))


def pair_counts(elements: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Elements counted per (group, value); NULL values count 0 but keep their group."""
    return elements.groupBy(*group_cols, value_col).agg(
        F.count(value_col).cast("bigint").alias("__n"))


def multiset_by(elements: DataFrame, group_cols: list[str], value_col: str,
                list_col: str, count_col: str | None = None) -> DataFrame:
    """Per group, the non-null values as a sorted multiset, and optionally its size.

    Values are counted per (group, value) first; each group then collects one
    (value, count) entry per distinct value and expands it, so repeated values
    never travel the network one by one.
    """
    pairs = pair_counts(elements, group_cols, value_col)
    entries = F.collect_list(F.when(F.col("__n") > 0, F.struct(F.col(value_col).alias("v"),
                                                               F.col("__n").alias("n"))))
    grouped = pairs.groupBy(*group_cols).agg(entries.alias("__e"),
                                             F.sum("__n").cast("bigint").alias("__total"))
    expanded = F.flatten(F.transform(F.array_sort(F.col("__e")),
                                     lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    cols = [*group_cols, expanded.alias(list_col)]
    if count_col:
        cols.append(F.col("__total").alias(count_col))
    return grouped.select(*cols)


def transactions_by_message(messages: DataFrame) -> DataFrame:
    """Per message id, all alerted transaction ids across its records, and their count."""
    return multiset_by(explode_alerted(messages), ["kafka_message_id"], "transactionId",
                       "transactions", "txn_count")


def transactions_by_alert(messages: DataFrame) -> DataFrame:
    """Per alert id, every related transaction id across all messages, repeats kept."""
    elements = explode_relationships(messages)
    return multiset_by(elements, ["alertId"], "transactionId", "transactionIds")


def transactions_by_message_alert(messages: DataFrame) -> DataFrame:
    """Per (message, alert): transactions and count; the message id is then dropped."""
    elements = explode_relationships(messages)
    out = multiset_by(elements, ["message_id", "alertId"], "transactionId",
                      "transactions", "txn_count")
    return out.select("alertId", "transactions", F.col("txn_count").cast("int"))


def pair_multiplicity(messages: DataFrame) -> DataFrame:
    """Per (alert, transaction): the id repeated once per occurrence, and the count."""
    pairs = pair_counts(explode_relationships(messages), ["alertId"], "transactionId")
    return pairs.select(
        "alertId", "transactionId",
        F.when(F.col("transactionId").isNull(), F.array().cast("array<string>"))
        .otherwise(F.array_repeat("transactionId", F.col("__n").cast("int")))
        .alias("transactionIds"),
        F.col("__n").alias("txn_count"),
    )


def wrap_in_map(label: str, *cols: str) -> Column:
    """A one-entry map from the constant ``label`` to a struct of ``cols``."""
    return F.create_map(F.lit(label), F.struct(*cols))


def pair_messages(messages: DataFrame) -> DataFrame:
    """Each pair's statistics wrapped in a one-entry map under a fixed label."""
    pm = pair_multiplicity(messages)
    return pm.select(
        "alertId", "transactionIds", "txn_count",
        wrap_in_map(PAIR_MESSAGE_LABEL, "alertId", "transactionIds", "txn_count").alias("message"),
    )


def collect_pairs(pairs: DataFrame, by: list[str], cols: list[str],
                  name: str = "pairs") -> DataFrame:
    """Per group of ``by``, the rows' ``cols`` gathered into one array of structs.

    A grouping is required: gathering every pair of a table into a single
    array would put the whole table into one task.  ``inline`` flattens the
    array back into rows.
    """
    if not by:
        raise ValueError("collect_pairs needs grouping columns")
    return pairs.groupBy(*by).agg(F.collect_list(F.struct(*cols)).alias(name))


def project_fields(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Select nested fields by dotted path under new names (output name to path).

    Dotted access lets Parquet read only the named leaves of nested columns.
    """
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


def approx_transactions_per_alert(messages: DataFrame) -> DataFrame:
    """Per alert: estimated distinct transactions (HyperLogLog) and exact element count.

    A sketch starts as a short list of values, so alerts with few transactions
    are counted exactly and cost little, and grows to a fixed size with a
    standard error of about 1.6%, however hot the alert.
    """
    return explode_relationships(messages).groupBy("alertId").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transactionId", 12)).alias("distinct_transactions"),
        F.count(F.lit(1)).cast("bigint").alias("elements"),
    )


# Ranks within an alert -----------------------------------------------------------

def pair_ranks(elements: DataFrame, group_col: str = "alertId",
               order_col: str = "transactionId") -> DataFrame:
    """Rank and dense rank of each distinct (group, value), ordered by value, NULLs first.

    rank = 1 + rows of the group with a smaller value, dense rank = 1 +
    distinct smaller values.  Pairs are counted, range-sorted and
    checkpointed; each pair's prefix inside its own partition comes from a
    window over (partition, group), and the prefix from earlier partitions
    from a window over one summary row per (partition, group).  Neither
    window holds more than a partition's pairs, however hot the group.
    """
    g, v = F.col(group_col), F.col(order_col)
    counts = elements.groupBy(group_col, order_col).agg(F.count(F.lit(1)).alias("__c"))
    ordered = (counts.orderBy(g.asc_nulls_first(), v.asc_nulls_first())
               .withColumn("__p", F.spark_partition_id())
               .checkpoint(eager=True))
    local = Window.partitionBy("__p", group_col).orderBy(v.asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    with_local = ordered.select(
        group_col, order_col, "__p", "__c",
        F.coalesce(F.sum("__c").over(local), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.count(F.lit(1)).over(local), F.lit(0)).alias("__distinct_before"),
    )
    summary = ordered.groupBy("__p", group_col).agg(
        F.sum("__c").alias("__rows"), F.count(F.lit(1)).alias("__distinct"))
    earlier = Window.partitionBy(group_col).orderBy("__p").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = summary.select(
        "__p", group_col,
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__rows_off"),
        F.coalesce(F.sum("__distinct").over(earlier), F.lit(0)).alias("__distinct_off"),
    )
    joined = with_local.join(
        offsets, (with_local["__p"] == offsets["__p"])
        & with_local[group_col].eqNullSafe(offsets[group_col]), "inner")
    rank = (F.lit(1) + F.col("__rows_off") + F.col("__rows_before")).cast("int")
    dense = (F.lit(1) + F.col("__distinct_off") + F.col("__distinct_before")).cast("int")
    return joined.select(
        with_local[group_col].alias(group_col), with_local[order_col].alias(order_col),
        with_local["__c"].alias("__c"), rank.alias("txn_rank"),
        dense.alias("txn_dense_rank"), (rank - dense).alias("rank_gap"),
    )


def rank_transactions(messages: DataFrame) -> DataFrame:
    """Every relationship element with its transaction's rank, dense rank and gap.

    The pair ranks are checkpointed once; Spark chooses the join by their size
    and splits the partitions of hot pairs.
    """
    elements = explode_relationships(messages).select("message_id", "alertId", "transactionId")
    right = pair_ranks(elements).drop("__c").checkpoint(eager=True)
    cond = (elements["alertId"].eqNullSafe(right["alertId"])
            & elements["transactionId"].eqNullSafe(right["transactionId"]))
    return elements.join(right, cond, "inner").select(
        elements["message_id"], elements["alertId"], elements["transactionId"],
        "txn_rank", "txn_dense_rank", "rank_gap")


def transactions_by_rank_gap(messages: DataFrame) -> DataFrame:
    """Per (alert, rank gap): the group's non-null transactions and their count.

    Works on pair counts alone: the gap is a property of the pair, so the
    raw elements are never regrouped.
    """
    ranks = pair_ranks(explode_relationships(messages))
    entries = F.collect_list(F.when(F.col("transactionId").isNotNull(),
                                    F.struct(F.col("transactionId").alias("v"),
                                             F.col("__c").alias("n"))))
    grouped = ranks.groupBy("alertId", "rank_gap").agg(entries.alias("__e"))
    expanded = F.flatten(F.transform(F.array_sort(F.col("__e")),
                                     lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return grouped.select("alertId", expanded.alias("transactions"),
                          F.array_size(expanded).cast("bigint").alias("txn_count"))


def top_alerts(messages: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` alerts with the most relationship elements (ties by alert id).

    Elements are counted first; only the ``k`` winners get a distinct count.
    """
    elements = explode_relationships(messages).filter(F.col("alertId").isNotNull())
    top = elements.groupBy("alertId").count().orderBy(
        F.col("count").desc(), F.col("alertId").asc()).limit(k).select("alertId")
    winners = elements.join(F.broadcast(top), "alertId", "left_semi")
    return winners.groupBy("alertId").agg(
        F.count(F.lit(1)).cast("bigint").alias("elements"),
        F.hll_sketch_estimate(F.hll_sketch_agg("transactionId", 12)).alias("distinct_transactions"),
    ).orderBy(F.col("elements").desc(), F.col("alertId").asc()).select(
        "alertId", "elements", "distinct_transactions")
