"""Corpus I/O for plain text and SequenceFiles with long keys and text values. Both are read as raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FORMATS = ("text", "seq")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(
            f"the corpus format must be one of {FORMATS}, not {file_format!r}"
        )


def read_corpus(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read a corpus as (file_name, line) rows. For SequenceFiles, `file_name` is `<path>#<record key>`."""
    check_format(file_format)
    if file_format == "text":
        return read_text(spark, path)
    record_id = F.concat(F.lit(f"{path}#"), F.col("record_key").cast("string"))
    return read_sequencefile(spark, path).select(record_id.alias("file_name"), "line")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line) rows. The format has no quoting, so the CSV reader is not used."""
    return select_lines_with_file_name(spark.read.text(path))


def select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", F.col("value").alias("line"))


def write_text(lines: DataFrame, path: str) -> None:
    """Write the `line` column to a new directory of text files. Nulls are written as empty lines."""
    prepare_text_output(lines).write.text(path)


def prepare_text_output(lines: DataFrame, files_per_task: int = 1) -> DataFrame:
    """Select the `line` column, escaped so that it round-trips through text files unchanged.

    Readers strip a byte order mark (BOM) at the start of a file, so a first line starting with one gets a second.
    """
    line = F.col("line")
    index_in_partition = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    needs_extra_bom = (index_in_partition < files_per_task) & line.startswith(
        _BYTE_ORDER_MARK
    )
    return lines.select(
        F.when(needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def read_sequencefile(spark: SparkSession, path: str, splits: int = 0) -> DataFrame:
    """Read SequenceFiles as (record_key, line) rows, in at least `splits` partitions if they are large enough.

    Calls the Scala `SparkContext.sequenceFile` so that records stay in the JVM. The PySpark equivalent would
    pickle every record to a Python worker and back.
    """
    sc = spark.sparkContext
    converters = sc._jvm.org.apache.spark.WritableConverter
    class_tag = sc._jvm.scala.reflect.ClassTag.AnyRef()
    records_rdd = sc._jsc.sc().sequenceFile(
        path,
        max(splits, sc.defaultParallelism),
        class_tag,
        class_tag,
        converters.longWritableConverterFn(),
        converters.stringWritableConverterFn(),
    )
    jdf = spark._jsparkSession.createDataset(records_rdd, _record_encoder(spark)).toDF()
    return DataFrame(jdf, spark).toDF("record_key", "line")


def write_sequencefile(records: DataFrame, path: str, compressed: bool = False) -> None:
    """Write (record_key, line) rows to a new directory of SequenceFiles. Nulls are written as empty lines.

    Uses the Scala API, which writes every key as a long; the Python API infers a type for each value.
    If `compressed` is set, records are block-compressed with DEFLATE, so files stay splittable at block boundaries.
    """
    spark = records.sparkSession
    jvm = spark.sparkContext._jvm
    key_value_df = records.select(
        F.col("record_key").cast("long"), F.coalesce("line", F.lit(""))
    )
    factories = jvm.org.apache.spark.WritableFactory
    class_tag = jvm.scala.reflect.ClassTag.AnyRef()
    codec = (
        jvm.org.apache.hadoop.io.compress.DefaultCodec().getClass()
        if compressed
        else None
    )
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        getattr(key_value_df._jdf, "as")(_record_encoder(spark)).rdd(),
        class_tag,
        class_tag,
        factories.longWritableFactory(),
        factories.stringWritableFactory(),
    ).saveAsSequenceFile(path, jvm.scala.Option.apply(codec))


def _record_encoder(spark: SparkSession):
    encoders = spark.sparkContext._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.LONG(), encoders.STRING())
