"""Small synthetic test corpora and pure-Python reference implementations of shared steps."""

import random
import re
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from fairtouch.llm.queries import TOKENIZER
from fairtouch.llm.tokens import tokenizer_file
from fairtouch.runtime import create_local_df
from tests.support import physical_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row key value spans variant bucket removed n_words size copies plan draw target fields "
    "fingerprint component_id cell tile content scope vector label score queue ids digest start "
    "host path shape parsed learned leads _range _key _salt _slice"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  two  words\n",
    "ÄB c\u00a0d e\u2003f \x1c g\x85h \x00 🙂 <|endoftext|> it's",
    "x" * 5000,
]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    df = create_local_df(spark, [(*row, "web")[:3] for row in rows], DOCUMENT_SCHEMA)
    return with_conflicting_columns(df).repartition(partitions)


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns, "map(1, 2) AS `odd.name`")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@cache
def tokenizer(name=TOKENIZER):
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(text, name=TOKENIZER):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
