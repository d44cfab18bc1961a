"""Writer for the ARPA back-off language model format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import ORDERS
from wordcast.sources.model_files import write_ordered
from wordcast.sources.scratch import store
from wordcast.sources.tables import create_literal_df


def write_arpa(model: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write (gram, n, log10_p, log10_backoff) rows as a new ARPA file or ordered part files, and return the rows."""
    ngrams = store(model, **{f"order{n}": F.count_if(F.col("n") == n) for n in ORDERS})
    count_lines = "\n".join(f"ngram {n}={ngrams.facts[f'order{n}']}" for n in ORDERS)
    # Section headers have an empty `gram`, so each sorts before the n-grams of its order.
    headers = [
        f"\\data\\\n{count_lines}",
        *(f"\n\\{n}-grams:" for n in ORDERS),
        "\n\\end\\",
    ]
    headers_df = create_literal_df(
        model.sparkSession,
        F.posexplode(F.lit(headers)).alias("n", "line"),
        F.lit("").alias("gram"),
    )
    entries_df = ngrams.df.select(
        "n", "gram", F.concat_ws("\t", "log10_p", "gram", "log10_backoff").alias("line")
    )
    write_ordered(
        entries_df.unionByName(headers_df).orderBy("n", "gram"), path, single_file
    )
    return ngrams.df
