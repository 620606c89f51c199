"""Synthetic texts and DataFrame helpers for the corpus operator tests."""

import random
import re

import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12345 !!!",
    "a\u00a0b\u2028c\u3000 d\x85 \x1c e\x00f",
    "ÀÉÎ straße İstanbul 😀👩\u200d👩\u200d👧 漢字 e\u0301",
    "it's we'll 'd  two  spaces \n\n  tail  ",
    "before <|endoftext|> after",
    "line\r\nline\r\nline\n\nline",
]


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]


def create_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(list(rows), schema)


def create_docs_df(spark, texts):
    return create_df(spark, enumerate(texts))


def collect_sorted(df, *sort_cols):
    return df.orderBy(*(sort_cols or ["doc_id"])).collect()


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df):
    return bool(re.search("Python|InArrow|InPandas", get_executed_plan(df)))
