"""Pseudonymize PII by replacing it with surrogates that are consistent across a corpus.

The first pass collects the distinct entities and checks their surrogates for collisions with each other and with all
original values, retrying any that collide. The second pass rewrites the texts: it derives surrogates from the key, so
it only needs the attempt numbers of the few entities that were retried. These are identified by HMAC digest, so the
scratch tables containing raw PII are deleted before the second pass starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.llm.entities import find_mentions
from wordcast.llm.frames import attach, passthrough_struct, save
from wordcast.llm.surrogates import (
    ATTEMPTS_PER_LENGTH,
    normalize_entity,
    hmac_digest,
    surrogate,
    match_mention_format,
)
from wordcast.operators.joins import lookup
from wordcast.sources.scratch import MaterializedTable, frees_scratch

_ADDED_COLUMNS = ("n_entities", "entities")
_ENTITY_KEYS = ("kind", "value")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_MAX_ATTEMPTS = 8 * ATTEMPTS_PER_LENGTH


@frees_scratch
def replace_pii(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, email and network addresses, phone, card, bank and social security numbers, and secrets.

    Each (doc_id, text) row is returned with the rewritten `text`, its `entities` as (kind, start, end) in zero-based
    code point offsets, and `n_entities`. All mentions of an entity map to the same surrogate across documents, and
    distinct entities map to distinct surrogates. No surrogate equals an original value in the corpus, except that
    known given names are permuted among themselves.

    Returns one row per input row, including duplicates and rows with a null doc_id. Null texts and texts without
    mentions are unchanged. Other columns are passed through unless their names clash with an added column. Texts are
    never truncated, and empty input produces empty output.
    """
    if not key:
        raise ValueError("the key must not be empty")
    rows = docs.select(
        passthrough_struct(docs, _ADDED_COLUMNS),
        F.xxhash64("doc_id", "text").alias("doc"),
        F.make_valid_utf8("text").alias("text"),
    )
    mentions = save(
        rows.drop("row").mapInArrow(
            _list_entities, "doc long, kind string, value string"
        )
    )
    retried_entities = _resolve_collisions(
        mentions.df.select(*_ENTITY_KEYS).distinct(), key
    )
    attempts_by_doc = save(
        lookup(mentions, retried_entities, _ENTITY_KEYS, "inner")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("entity", "attempt")).alias("attempts"))
    )

    @F.arrow_udf(
        "text string, entities array<struct<kind: string, start: long, end: long>>"
    )
    def rewrite(texts: pa.Array, attempts: pa.Array) -> pa.Array:
        retries = attempts.flatten()
        return _replace_entities(
            key,
            texts,
            dict(
                zip(
                    retries.field("entity").to_pylist(),
                    retries.field("attempt").to_pylist(),
                )
            ),
        )

    return (
        attach(rows, attempts_by_doc, ["doc"])
        .select("row", rewrite.asNondeterministic()("text", "attempts").alias("new"))
        .withColumn(
            "row", F.col("row").withField("text", F.coalesce("new.text", "row.text"))
        )
        .select(
            "row.*",
            F.size("new.entities").cast("long").alias("n_entities"),
            "new.entities",
        )
    )


def _list_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = {
            (row, kind, normalize_entity(kind, text[start:end]))
            for row, text, mentions in find_mentions(batch["text"])
            for start, end, kind in mentions
        }
        if entities:
            rows, kinds, values = map(pa.array, zip(*sorted(entities)))
            yield pa.record_batch(
                {"doc": batch["doc"].take(rows), "kind": kinds, "value": values}
            )


def _resolve_collisions(entities: DataFrame, key: bytes) -> MaterializedTable:
    """Return (kind, value, entity, attempt) for entities that needed a retry to get a unique surrogate.

    On a collision, the smallest value gets the surrogate. Original values and already assigned surrogates are reserved
    by adding them with an empty value, which sorts first.
    """
    reserved = entities.where(F.col("kind") != "given_name").withColumnRenamed(
        "value", "surrogate"
    )
    pending, attempt_results = entities, []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.mapInArrow(
            partial(_generate_surrogates, key, attempt),
            "kind string, value string, entity string, surrogate string",
        )
        with_reserved = candidates.unionByName(
            reserved.withColumn("value", F.lit("")), allowMissingColumns=True
        )
        is_assigned = F.col("value") == F.min("value").over(
            Window.partitionBy("kind", "surrogate")
        )
        flagged = with_reserved.withColumns(
            {"won": is_assigned, "attempt": F.lit(attempt)}
        ).where(F.col("value") != "")
        attempt_results.append(save(flagged, lost=F.count_if(~F.col("won"))))
        assigned = reduce(
            DataFrame.union, (result.df for result in attempt_results)
        ).where("won")
        if not attempt_results[-1].facts["lost"]:
            return save(
                assigned.where(F.col("attempt") > 0).select(
                    *_ENTITY_KEYS, "entity", "attempt"
                )
            )
        pending = attempt_results[-1].df.where(~F.col("won")).select(*_ENTITY_KEYS)
        reserved = assigned.select("kind", "surrogate").union(
            attempt_results[0].df.select(*_ENTITY_KEYS)
        )
    raise RuntimeError(
        f"some entities still have no surrogate of their own after {_MAX_ATTEMPTS} attempts"
    )


def _generate_surrogates(
    key: bytes, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities = list(zip(batch["kind"].to_pylist(), batch["value"].to_pylist()))
        digests = pa.array(
            [hmac_digest(key, *entity).hex() for entity in entities], pa.string()
        )
        surrogates = pa.array(
            [surrogate(key, *entity, attempt) for entity in entities], pa.string()
        )
        yield batch.append_column("entity", digests).append_column(
            "surrogate", surrogates
        )


def _replace_entities(
    key: bytes, texts: pa.Array, attempts_by_digest: dict[str, int]
) -> pa.Array:
    """Return a (text, entities) struct per text. Unchanged texts are null, to avoid sending them back to the JVM."""
    rewritten = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row, text, mentions in find_mentions(texts):
        parts, read_pos, write_pos = [], 0, 0
        for start, end, kind in mentions:
            value = normalize_entity(kind, text[start:end])
            attempt = attempts_by_digest.get(hmac_digest(key, kind, value).hex(), 0)
            replacement = match_mention_format(
                kind, text[start:end], surrogate(key, kind, value, attempt)
            )
            parts += [text[read_pos:start], replacement]
            write_pos += start - read_pos + len(replacement)
            spans[row].append(
                {"kind": kind, "start": write_pos - len(replacement), "end": write_pos}
            )
            read_pos = end
        rewritten[row] = "".join(parts) + text[read_pos:]
    return pc.make_struct(
        pa.array(rewritten, pa.string()),
        pa.array(spans, _SPANS_TYPE),
        field_names=["text", "entities"],
    )
