"""Token counts of whole texts under a word-level BPE vocabulary.

Most words of a corpus are single tokens. Which strings of the vocabulary encode alone as exactly
one token is found out once, on the driver, with the tokenizer itself; words among them are counted
by a dictionary lookup, and only the others go through the merges, once for each distinct word of
a task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.words import groups
from cairn.sources.tables import read_table

#: Words remembered by a task beside the whole tokens; then the memory is emptied and fills anew.
REMEMBERED = 500_000
#: Longer words are merged each time instead of being remembered.
LONGEST_REMEMBERED = 64
WORD_END = "</w>"


def whole_tokens(tokenizer_json: str) -> list[bytes]:
    """The vocabulary strings that the tokenizer encodes alone as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    strings = sorted({s.removesuffix(WORD_END) for s in tokenizer.get_vocab()})
    strings = [s for s in strings if s and not any(c.isspace() for c in s)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s.encode() for s, e in zip(strings, encoded) if len(e) == 1]


class TokenCounter:
    """Counts tokens word by word.

    A word is what stands between ASCII white space. The tokenizer must drop white space and never
    join what it separates, so that a text has as many tokens as its words have together.
    """

    def __init__(self, tokenizer_json: str, single: list[bytes]):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.single = dict.fromkeys(single, 1)
        self.known = dict(self.single)

    def merged(self, words: list[bytes]) -> list[int]:
        texts = [w.decode() for w in words]
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def counts(self, texts: list[bytes]) -> list[int]:
        words = [t.split() for t in texts]
        new = list(set().union(*words) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED + len(self.single):
            self.known = dict(self.single)
            new = list(set().union(*words) - self.known.keys())
        found = dict(zip(new, self.merged(new)))
        self.known.update(found)
        out = [sum(map(self.known.__getitem__, w)) for w in words]
        for w in found:
            if len(w) > LONGEST_REMEMBERED:
                del self.known[w]
        return out


def token_counter(spark: SparkSession, tokenizer_path: str):
    """A function of a text column that gives its number of tokens; NULL counts as empty.

    The tokenizer file (`tokenizers` JSON) is read on the driver and sent along; its size is that
    of a vocabulary, whatever the corpus.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        text = f.read()
    shared = spark.sparkContext.broadcast((text, whole_tokens(text)))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            out: list[int] = []
            raw = batch.fill_null("")
            for low, high in groups(raw):
                out += counter.counts(raw.slice(low, high - low).cast(pa.binary()).to_pylist())
            yield pa.array(out, type=pa.int64())

    return F.arrow_udf(count, "long")


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of `docs`.

    n_bytes is the length of the text in UTF-8; over_limit says whether it has more than `limit`
    tokens. NULL texts count as empty: 0 bytes, 0 tokens. Repeated rows are counted each; other
    columns of `docs` are ignored.
    """
    count = token_counter(docs.sparkSession, tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the documents table with the tokenizer in the folder TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path)
