"""The recommendation store as seen through its log of puts, and lookups against it.

The current content is the latest put of each (namespace, key): greatest
``written_at``, ties to the greatest value text.  A stored value is valid
when it parses as a JSON array whose elements are all two-element arrays of
a string and a number; anything else (truncated or non-JSON text) is
corrupt and never served.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadvec.functions.json import one_json_value
from threadvec.operators.profiles_view import strip_space

SHOWN = 20
_NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"


def latest_store_records(puts: DataFrame) -> DataFrame:
    """``(namespace, key, value, written_at, n_puts)``: one row per exact (namespace, key).

    ``max`` over ``(written_at, value)`` is partially aggregated, so a key
    put many times is reduced on every partition before the shuffle.
    """
    agg = puts.groupBy("namespace", "key").agg(
        F.max(F.struct("written_at", "value")).alias("_w"),
        F.count(F.lit(1)).alias("n_puts"))
    return agg.select("namespace", "key", F.col("_w.value").alias("value"),
                      F.col("_w.written_at").alias("written_at"), "n_puts")


def _elements(value: Column) -> Column:
    return F.try_variant_get(one_json_value(value), "$", "array<variant>")


def _pair(e: Column) -> Column:
    return F.try_variant_get(e, "$", "array<variant>")


def _is_pair(e: Column) -> Column:
    p = _pair(e)
    return (p.isNotNull() & (F.size(p) == 2)
            & F.coalesce(F.schema_of_variant(p[0]) == "STRING", F.lit(False))
            & F.coalesce(F.schema_of_variant(p[1]).rlike(_NUMBER), F.lit(False)))


def decoded_items(value: Column) -> tuple[Column, Column]:
    """``(valid, items)``; ``items`` is ``array<struct<community, similarity>>`` or null."""
    elems = _elements(value)
    valid = F.coalesce(elems.isNotNull() & F.forall(elems, _is_pair), F.lit(False))
    items = F.transform(elems, lambda e: F.struct(
        F.try_variant_get(_pair(e)[0], "$", "string").alias("community"),
        F.try_variant_get(_pair(e)[1], "$", "double").alias("similarity")))
    return valid, F.when(valid, items)


def repaired_records(puts: DataFrame) -> DataFrame:
    """``(namespace, key, value, written_at, n_names)``: every put moved to the name that lookups use.

    Older namespaces get their present name, keys are trimmed and lower-cased.
    The latest valid list of a name is kept; ``value`` is null if it has none.
    ``n_names`` counts the names its puts were stored under.
    """
    namespace = (F.when(F.col("namespace") == "authorknn", "author")
                 .when(F.col("namespace") == "subredditknn", "subreddit").otherwise(F.col("namespace")))
    valid, _ = decoded_items(F.col("value"))
    moved = puts.select(namespace.alias("namespace"), F.lower(strip_space("key")).alias("key"),
                        F.struct("namespace", "key").alias("_name"),
                        F.when(valid, F.struct("written_at", "value")).alias("_put"))
    return (moved.groupBy("namespace", "key")
            .agg(F.max("_put").alias("_put"), F.count_distinct("_name").alias("n_names"))
            .select("namespace", "key", "_put.value", "_put.written_at", "n_names"))


def decode_payloads(current: DataFrame) -> DataFrame:
    """``(namespace, key, valid, n_items, top_community, top_similarity)``."""
    valid, items = decoded_items(F.col("value"))
    d = current.select("namespace", "key", valid.alias("valid"), items.alias("_items"))
    first = F.get(F.col("_items"), 0)
    return d.select("namespace", "key", "valid",
                    F.when(F.col("valid"), F.size("_items")).cast("int").alias("n_items"),
                    first["community"].alias("top_community"),
                    first["similarity"].alias("top_similarity"))


def explode_lists(current: DataFrame) -> DataFrame:
    """``(namespace, key, position, community, similarity)`` for every item of every valid list."""
    valid, items = decoded_items(F.col("value"))
    d = current.select("namespace", "key", items.alias("_items")).where(F.col("_items").isNotNull())
    e = d.select("namespace", "key", F.posexplode("_items").alias("_pos", "_item"))
    return e.select("namespace", "key", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_item.community").alias("community"),
                    F.col("_item.similarity").alias("similarity"))


def _with_lists(wanted: DataFrame, current: DataFrame) -> DataFrame:
    """Adds ``_items``, the stored list of ``(_ns, _key)``, or null.

    Records that nobody asks for are dropped first, so only lists that are shown get decoded, each once.
    """
    stored = current.select(F.col("namespace").alias("_ns"), F.col("key").alias("_key"), "value")
    _, items = decoded_items(F.col("value"))
    served = (stored.join(wanted.select("_ns", "_key").distinct(), ["_ns", "_key"], "left_semi")
              .select("_ns", "_key", items.alias("_items")))
    return wanted.join(served.where(F.col("_items").isNotNull()), ["_ns", "_key"], "left")


def _normalized_requests(requests: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """``(request_id, _kind, _ns, _key)``: the request's kind and the store namespace it reads.

    ``names`` maps a kind to its namespace (bucket or hash name); publishing
    uses the same map, so a reader finds what the writer put.
    """
    names = names or {"author": "author", "subreddit": "subreddit"}
    kind = F.lower(strip_space("kind"))
    known = F.when(kind.isin(*names), kind)
    mapping = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return requests.select(
        "request_id", known.alias("_kind"), F.element_at(mapping, known).alias("_ns"),
        F.lower(strip_space("query")).alias("_key"))


def lookup(requests: DataFrame, current: DataFrame, shown: int = SHOWN,
           names: dict[str, str] | None = None) -> DataFrame:
    """``(request_id, found, position, community, similarity)``, the first ``shown`` items.

    A request that is not found, or finds an empty list, gives one row with
    null position, community and similarity.
    """
    joined = _with_lists(_normalized_requests(requests, names), current)
    found = F.col("_items").isNotNull()
    listed = joined.select("request_id", found.alias("found"),
                           F.posexplode_outer(F.slice(F.col("_items"), 1, shown))
                           .alias("_pos", "_item"))
    return listed.select("request_id", "found", (F.col("_pos") + 1).cast("int").alias("position"),
                         F.col("_item.community").alias("community"),
                         F.col("_item.similarity").alias("similarity"))


def lookup_misses(requests: DataFrame, current: DataFrame,
                  names: dict[str, str] | None = None) -> DataFrame:
    """``(kind_norm, n_requests, n_found, n_missing)`` per normalized kind, ``invalid`` for the rest."""
    joined = _with_lists(_normalized_requests(requests, names), current)
    found = F.col("_items").isNotNull()
    return (joined.groupBy(F.coalesce("_kind", F.lit("invalid")).alias("kind_norm"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(found, 1)).alias("n_found"),
                 F.count(F.when(~found, 1)).alias("n_missing")))
