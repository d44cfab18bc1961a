"""Tests for exporting shards, encoded and quantized models, and back-off models."""

import inspect
import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.support import (
    assert_rows_equal,
    create_corpus_df,
    create_df,
    hebrew,
    run_sql,
    to_tuples,
    yearly,
)
from wordcast.operators import backoff, serving
from wordcast.operators.counting import NgramCounts
from wordcast.operators.model import build_trigram_model
from wordcast.plans import exports, inputs_sql
from wordcast.runs import export
from wordcast.sources.arpa import write_arpa


def expected_probabilities(data_dir):
    contexts = brute.ReferenceModel.of(data_dir).continuations()
    return {
        (*context, w3): p
        for context, word_probs in contexts.items()
        for w3, p in word_probs.items()
    }


class ArpaModel:
    """Parses an ARPA file and computes back-off probabilities as a decoder would."""

    def __init__(self, path):
        header, *sections, footer = path.read_text("utf-8").strip().split("\n\n")
        assert header.splitlines() == ["\\data\\"] + [
            f"ngram {n}={len(section.splitlines()) - 1}"
            for n, section in enumerate(sections, 1)
        ]
        assert footer == "\\end\\"
        self.listed, self.backoff = {}, {}
        for n, section in enumerate(sections, 1):
            heading, *lines = section.splitlines()
            assert heading == f"\\{n}-grams:"
            for log_p, text, *log_backoff in (line.split("\t") for line in lines):
                ngram = tuple(text.split())
                assert len(ngram) == n
                self.listed[ngram] = 10 ** float(log_p)
                self.backoff[ngram] = 10 ** float(*log_backoff)
        self.words = [ngram[0] for ngram in self.listed if len(ngram) == 1]

    def chance(self, ngram):
        return self.listed.get(ngram) or self.backoff.get(
            ngram[:-1], 1.0
        ) * self.chance(ngram[1:])

    def assert_normalised(self):
        for history in [(), *(ngram for ngram in self.listed if len(ngram) < 3)]:
            assert sum(
                self.chance((*history, word)) for word in self.words
            ) == pytest.approx(1, abs=1e-6)


def test_shards_are_sorted_balanced_and_indexed(
    spark, like_a_cluster, odd_data, tmp_path
):
    rows = sorted(
        to_tuples(exports.sort_model_into_shards(spark, odd_data, str(tmp_path))),
        key=lambda row: row[1],
    )
    max_prob_sql = (
        f"(SELECT w1, w2, w3, max(p) AS p FROM {inputs_sql.SAVED_MODEL} GROUP BY ALL)"
    )
    assert_rows_equal(
        [row[1:] for row in rows],
        to_tuples(
            run_sql(odd_data, f"FROM {inputs_sql.add_line_numbers(max_prob_sql)}")
        ),
    )

    assert rows[0][0] == 0 and 8 <= rows[-1][0] < 16
    for prev_row, next_row in pairwise(rows):
        assert next_row[0] - prev_row[0] in (
            (0,) if prev_row[2:4] == next_row[2:4] else (0, 1)
        )
    max_context_size = max(Counter(row[2:4] for row in rows).values())
    index = spark.read.parquet(f"{tmp_path}/model/index").collect()
    assert len(index) == rows[-1][0] + 1
    for entry in index:
        shard_rows = [row for row in rows if row[0] == entry.shard_no]
        lines = (
            (tmp_path / f"model/shards/shard-{entry.shard_no:05d}.txt")
            .read_text("utf-8")
            .splitlines()
        )
        assert (entry.first_context, entry.last_context) == (
            shard_rows[0][2:4],
            shard_rows[-1][2:4],
        )
        assert (
            entry.row_count
            == len(shard_rows)
            == len(lines)
            <= len(rows) / 16 + max_context_size
        )


def test_vocabulary_decodes_encoded_model(spark, odd_data, tmp_path):
    encoded = to_tuples(exports.export_encoded_model(spark, odd_data, str(tmp_path)))
    id_to_word = {
        row.id: row.word
        for row in spark.read.parquet(f"{tmp_path}/vocabulary").collect()
    }
    assert sorted(id_to_word) == list(range(1, len(id_to_word) + 1))
    decoded = [(*map(id_to_word.get, ids), p) for *ids, p in encoded]
    assert_rows_equal(
        decoded,
        [(*trigram, p) for trigram, p in expected_probabilities(odd_data).items()],
    )


def test_quantization_preserves_order_and_bounds_error(spark, odd_data, tmp_path):
    exact = expected_probabilities(odd_data)
    quantized = sorted(
        (exact[row[:3]], *row[3:])
        for row in to_tuples(exports.quantize_model(spark, odd_data, str(tmp_path)))
    )
    assert len(quantized) == len(exact) and (quantized[0][1], quantized[-1][1]) == (
        0,
        255,
    )
    assert all(
        a[1] <= b[1] and (a[1] < b[1]) == (a[2] < b[2]) for a, b in pairwise(quantized)
    )
    log_range = math.log(quantized[-1][0] / quantized[0][0])
    assert (
        max(abs(math.log(approx_p / p)) for p, _, approx_p in quantized)
        <= log_range / 512 + 1e-9
    )
    assert spark.read.parquet(f"{tmp_path}/model").columns == ["w1", "w2", "w3", "code"]


def test_equal_probabilities_quantize_to_single_code(spark):
    model_df = create_df(
        spark,
        [("a", "b", "c", 0.25), ("a", "b", "d", 0.25)],
        "w1 string, w2 string, w3 string, p double",
    )
    assert_rows_equal(
        serving.dequantize(*serving.quantize(model_df)),
        [("a", "b", "c", 0, 0.25), ("a", "b", "d", 0, 0.25)],
    )


def test_backoff_model_is_normalized_before_and_after_pruning(
    spark, odd_data, tmp_path
):
    exports.export_backoff_model(spark, odd_data, str(tmp_path))
    exports.prune_backoff_model(spark, odd_data, str(tmp_path), max_grams=60)
    full = ArpaModel(tmp_path / "model.arpa")
    pruned = ArpaModel(tmp_path / "pruned.arpa")

    full.assert_normalised()
    pruned.assert_normalised()
    assert pruned.words == full.words and len(pruned.listed) == len(full.words) + 60
    assert all(full.listed[ngram] == p for ngram, p in pruned.listed.items())
    assert all(ngram[:-1] in pruned.listed for ngram in pruned.listed if len(ngram) > 1)


def test_pruning_keeps_ngrams_with_highest_relative_entropy(spark, tmp_path):
    letters = "abcde"
    ngrams = [f"{a} {b} {c}" for a in letters for b in letters for c in letters][::4]
    corpus_df = create_corpus_df(
        spark,
        yearly(*((ngram, 1 + i**2 % 47) for i, ngram in enumerate(ngrams)), ("f", 9)),
    )
    model = backoff.build_witten_bell_model(NgramCounts.of_corpus(corpus_df))
    write_arpa(backoff.to_log10(model), f"{tmp_path}/full.arpa")
    full = ArpaModel(tmp_path / "full.arpa")

    def kl_divergence_if_pruned(ngram):
        history = ngram[:-1]
        original_probs = {word: full.chance((*history, word)) for word in full.words}
        backoff_words = [
            word
            for word in full.words
            if (*history, word) == ngram or (*history, word) not in full.listed
        ]
        lower_order_probs = {
            word: full.chance((*history[1:], word)) for word in backoff_words
        }
        backoff_weight = sum(original_probs[word] for word in backoff_words) / sum(
            lower_order_probs.values()
        )
        history_prob = math.prod(full.chance(history[:n]) for n in range(1, len(ngram)))
        return history_prob * sum(
            original_probs[word]
            * math.log(
                original_probs[word] / (backoff_weight * lower_order_probs[word])
            )
            for word in backoff_words
        )

    losses = {
        ngram: kl_divergence_if_pruned(ngram) for ngram in full.listed if len(ngram) > 1
    }
    scores = {
        ngram: max(
            loss
            for extension, loss in losses.items()
            if extension[: len(ngram)] == ngram
        )
        for ngram in losses
    }
    expected = sorted(scores, key=lambda ngram: (-scores[ngram], len(ngram)))[
        : math.ceil(len(scores) / 2)
    ]
    retained_df = backoff.prune_by_entropy(model, keep=0.5).where("n > 1")
    assert {row.gram for row in retained_df.collect()} == set(map(" ".join, expected))
    assert hebrew("f") in full.words


def test_uncapped_pruning_keeps_default_fraction_and_can_write_part_files(
    spark, odd_data, tmp_path
):
    assert (
        inspect.signature(exports.prune_backoff_model).parameters["max_grams"].default
        is None
    )
    higher_order_count = (
        exports.export_backoff_model(spark, odd_data).where("n > 1").count()
    )
    pruned_df = exports.prune_backoff_model(
        spark, odd_data, str(tmp_path), single_file=False
    )
    assert pruned_df.where("n > 1").count() == math.ceil(higher_order_count / 4)
    part_files = sorted((tmp_path / "pruned.arpa").glob("part-*"))
    (tmp_path / "joined").write_bytes(
        b"".join(part.read_bytes() for part in part_files)
    )
    assert len(ArpaModel(tmp_path / "joined").listed) == pruned_df.count()


def test_each_index_byte_range_covers_exactly_one_context(
    spark, like_a_cluster, odd_data, tmp_path
):
    index = to_tuples(exports.index_model_file(spark, odd_data, str(tmp_path)))
    content = (tmp_path / "indexed/model.txt").read_bytes()
    assert sum(row[3] for row in index) == len(content) > 0
    for w1, w2, offset, length, count, first_word in index:
        *lines, remainder = content[offset : offset + length].decode().split("\n")
        assert (
            not remainder
            and len(lines) == count
            and lines[0].startswith(f"{w1} {w2} {first_word}\t")
        )
        assert all(line.startswith(f"{w1} {w2} ") for line in lines)


def test_exported_corpus_is_splittable_and_published_only_after_read_back_check(
    spark, tmp_path, monkeypatch
):
    count_exprs = (f"id + 1 AS {column}" for column in export.COUNTS)
    ngrams_df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha(string(id)) AS w1",
        "if(id = 0, ' ', 'b') AS w2",
        "'c' AS w3",
        "1999 AS pub_year",
        *count_exprs,
    )
    splits = to_tuples(
        export.export_sequence_files(ngrams_df, f"{tmp_path}/good")
        .groupBy(F.spark_partition_id())
        .count()
    )
    files = list((tmp_path / "good/corpus").glob("part-*"))
    assert sum(record_count for _, record_count in splits) == 19_999 and len(
        splits
    ) > len(files)
    assert all(
        b"\x01\x01*org.apache.hadoop.io.compress.DefaultCodec"
        in file.read_bytes()[:200]
        for file in files
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/good/quarantine").select("w2", "verdict"),
        [(" ", "bad_token")],
    )

    original_read = export.read_sequencefile
    monkeypatch.setattr(
        export, "read_sequencefile", lambda *args: original_read(*args).limit(3)
    )
    with pytest.raises(OSError, match="but read 3"):
        export.export_sequence_files(ngrams_df.limit(9), f"{tmp_path}/bad")
    assert not (tmp_path / "bad").exists()
