"""Token counts of whole texts, without making token ids for them.

A byte-level BPE tokenizer first splits a text into pre-tokens and then merges bytes
inside each of them, so a text's count is the sum over its pre-tokens.  Language repeats
its pre-tokens: every task encodes each distinct one once and joins the counts to the
documents' pre-token frequencies.  Nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import pretokens, textblocks

#: Distinct pre-tokens that a task remembers before it starts afresh.
MEMORY = 500_000


def count_tokens(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, n_bytes, n_tokens` for every row, repeated rows and null ids included.

    `tokenizer_path` names a tokenizer file with a byte-level BPE model, which the driver
    reads and sends to the tasks.  Special tokens that a text spells out count as one token
    each, as in the tokenizer's own encoding; none are added.  Null texts count as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    settings = json.loads(definition)
    split = settings.get("pre_tokenizer") or {}
    plain = settings.get("normalizer") is None and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"])
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True) or not plain:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    specials = [token["content"] for token in settings["added_tokens"]]
    return rows.mapInArrow(_counter(definition, specials, pretokens.classes(_matching), id_col), f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def _matching(kind: str, text: str) -> str:
    """The characters of a class, as the tokenizer's own patterns know it."""
    from tokenizers import Regex, normalizers

    return normalizers.Replace(Regex(f"[^{kind}]"), "").normalize_str(text)


def _counter(definition: str, specials: list[str], characters: dict[str, str], id_col: str):
    def count(batches):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(definition)
        pieces = pretokens.splitter(characters)
        special = re.compile("|".join(map(re.escape, specials))) if specials else None
        known: dict[str, int] = {}
        for batch in batches:
            sizes, tokens = [], []
            for first, last in textblocks.row_blocks(batch.column(1), 1 << 20):
                found = []
                for text in batch.column(1)[first:last].to_pylist():
                    text = text or ""
                    parts = special.split(text) if special else [text]
                    frequencies = Counter(pieces(parts[0]))
                    for part in parts[1:]:
                        frequencies.update(pieces(part))
                    found.append((len(parts) - 1, frequencies))
                    sizes.append(len(text.encode()))
                if len(known) > MEMORY:
                    known.clear()
                new = list(set().union(*(f for _, f in found)).difference(known))
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                tokens += [extra + sum(known[piece] * times for piece, times in f.items()) for extra, f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    return count
