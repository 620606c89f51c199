"""Order tracking and session reconciliation over stored FIX and gateway messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    substr,
    to_json,
    when,
)

from logsluice.functions import regex, times
from logsluice.operators.graphs import connected_components
from logsluice.operators.joins import adaptive_lookup_join, salted_join
from logsluice.operators.store import STREAM, deduplicate_messages
from logsluice.storage import materialize

# Capture a body's order reference and the reference it replaces, in FIX or brace notation.
ORDER_REF_PATTERN = r'(?:\x0111=|Ref=")([^\x01"]+)[\x01"]'
REPLACED_REF_PATTERN = r'(?:\x0141=|Replaces=")([^\x01"]+)[\x01"]'


def compute_response_latencies(stored_messages: DataFrame) -> DataFrame:
    """Compute the request-to-response latency of each order in each stream.

    The request is the order's first message; the response is its first in another direction.
    """
    with_order_ref = stored_messages.withColumn(
        "order_ref", _extract_order_ref(ORDER_REF_PATTERN)
    )
    messages = deduplicate_messages(
        with_order_ref.filter(col("order_ref").isNotNull()),
        *("order_ref", "direction", "message_ts", "ts_nanos"),
    )
    orders = (
        messages.groupBy(*STREAM, "order_ref", "direction")
        .agg(
            F.min("seq_no").alias("seq_no"),
            min_by("message_ts", "seq_no").alias("message_ts"),
            min_by("ts_nanos", "seq_no").alias("ts_nanos"),
            count("*").alias("n_messages"),
        )
        .withColumn("opener", struct("seq_no", "direction", "message_ts", "ts_nanos"))
        .groupBy(*STREAM, "order_ref")
        .agg(
            sort_array(collect_list("opener")).alias("openers"),
            F.sum("n_messages").alias("n_messages"),
        )
    )
    request = get("openers", 0)
    response = get("openers", 1)
    latency_micros = times.micros_between(request["message_ts"], response["message_ts"])
    latency_nanos = (
        latency_micros.cast("decimal(20)") * 1_000
        + response["ts_nanos"]
        - request["ts_nanos"]
    )
    return orders.select(
        *STREAM,
        "order_ref",
        request["seq_no"].alias("request_seq_no"),
        request["direction"].alias("request_direction"),
        response["seq_no"].alias("response_seq_no"),
        latency_nanos.try_cast("bigint").alias("latency_ns"),
        "n_messages",
    )


def reconcile_session_endpoints(
    stored_messages: DataFrame, near_prefix: str, far_prefix: str
) -> DataFrame:
    """Reconcile the messages logged by the two endpoints of each session, matching on body.

    An endpoint's alias is ``near_prefix`` or ``far_prefix`` followed by the session name.
    Sessions with rows from only one endpoint are excluded.
    """
    alias = col("session_alias")
    is_near = col("is_near")
    prefix_length = when(is_near, len(near_prefix)).otherwise(len(far_prefix))
    endpoint_messages = (
        stored_messages.filter(
            alias.startswith(near_prefix) | alias.startswith(far_prefix)
        )
        .withColumn("is_near", alias.startswith(near_prefix))
        .withColumn("session_name", substr(alias, prefix_length + 1))
    )
    session_key = ["book", "session_name"]
    sessions = endpoint_messages.groupBy(*session_key).agg(
        (bool_or(is_near) & bool_or(~is_near)).alias("both")
    )
    # Materialize so Spark knows the size: it broadcasts if small and splits a skewed join if not.
    paired_sessions = materialize(
        sessions.filter("both").select(*session_key), "two-ended-sessions"
    )

    def build_first_message_aggs(endpoint: str, is_endpoint: Column) -> list[Column]:
        seq_no = when(is_endpoint, col("seq_no"))
        return [
            F.min(seq_no).alias(f"{endpoint}_seq_no"),
            min_by("message_ts", seq_no).alias(f"{endpoint}_ts"),
        ]

    status = (
        when(col("far_seq_no").isNull(), "NEAR_ONLY")
        .when(col("near_seq_no").isNull(), "FAR_ONLY")
        .otherwise("BOTH")
    )
    return (
        adaptive_lookup_join(
            endpoint_messages.filter(col("body") != ""),
            paired_sessions,
            session_key,
            ["seq_no"],
            "left_semi",
        )
        .groupBy(*session_key, "body")
        .agg(
            *build_first_message_aggs("near", is_near),
            *build_first_message_aggs("far", ~is_near),
        )
        .withColumn("match_status", status)
        .withColumn("transit_us", times.micros_between("near_ts", "far_ts"))
        .drop("near_ts", "far_ts")
    )


def build_amendment_chains(stored_messages: DataFrame) -> DataFrame:
    """Group each book's order references into chains linked by amendment messages."""
    order_ref = col("own")
    replaced_ref = col("replaced")
    with_refs = stored_messages.withColumns(
        {
            "own": _extract_order_ref(ORDER_REF_PATTERN),
            "replaced": _extract_order_ref(REPLACED_REF_PATTERN),
        }
    )
    ref_pair_counts = materialize(
        deduplicate_messages(with_refs, order_ref, replaced_ref)
        .groupBy("book", order_ref, replaced_ref)
        .count(),
        "order-mentions",
    )

    def build_node_id(ref: Column) -> Column:
        return to_json(array("book", ref))

    edges = ref_pair_counts.filter(order_ref != replaced_ref).select(
        build_node_id(order_ref).alias("a"), build_node_id(replaced_ref).alias("b")
    )
    ref_entries = array(
        struct(order_ref.alias("order_ref"), col("count")),
        struct(replaced_ref.alias("order_ref"), lit(0).alias("count")),
    )
    references = (
        ref_pair_counts.select("book", inline(ref_entries))
        .filter(col("order_ref").isNotNull())
        .groupBy("book", "order_ref")
        .agg(F.sum("count").alias("n_messages"))
        .withColumn("node", build_node_id(col("order_ref")))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    references = materialize(references.drop("node"), "order-references")
    chains = references.groupBy("component").agg(
        F.min("order_ref").alias("chain_ref"),
        count("*").alias("chain_size"),
        F.sum("n_messages").alias("chain_messages"),
    )
    return salted_join(
        references, chains, on=["component"], spread_by=["order_ref"]
    ).select("book", "order_ref", "chain_ref", "chain_size", "chain_messages")


def _extract_order_ref(pattern: str) -> Column:
    return regex.first_match(col("body"), pattern, 1)
