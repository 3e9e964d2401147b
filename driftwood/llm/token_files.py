"""Token-id files, compressed with Re-Pair grammars, that can be read from any document on."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood import workspace
from driftwood.llm.tables import corpus_table
from driftwood.llm.tokens import encoder, tokenizer_file

END_ID = 0
#: Ids in one block.  A block has a grammar of its own and is the most that a reader must hold.
BLOCK_IDS = 1 << 20
#: A pair is replaced if it occurs this often in a block; new symbols in each round; share of a block that a round must save.
LEAST_PAIRS, ROUND_RULES, LEAST_SAVED = 24, 4_096, 0.03
#: Pairs are counted in NO_SLOT slots, over which an odd factor spreads them; NO_SLOT takes those that don't count.
SLOT_BITS, HASH_FACTOR = 18, 0x9E3779B97F4A7C15
NO_SLOT = 1 << SLOT_BITS
FORMAT = ("shard int, block int, tokens long, first_doc {id}, last_doc {id}, doc_ids array<{id}>, doc_symbols binary, first_rule long, "
          "rules binary, rule_lengths binary, symbols binary")


def compress(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(symbols, symbols of each document, rules, first rule) for ``ids`` of documents that end at ``ends``.

    Each round gives the most frequent pairs of neighbours a new symbol each and replaces them from left to right,
    so rules may use those of earlier rounds.  A pair never crosses two documents.  Pairs are counted in a table of
    hashed slots, without sorting; of pairs that share a slot one is counted, and the next round hashes anew.  Rounds
    end when they would save little.
    """
    first = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    turn = -1
    while len(symbols) > 1:
        turn += 1
        pair = symbols[:-1].astype(np.uint64)
        pair <<= np.uint64(32)
        pair |= symbols[1:]
        slot = (pair * np.uint64(HASH_FACTOR * (2 * turn + 1) % 2 ** 64) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        slot[last[:-1]] = NO_SLOT
        held = np.zeros(NO_SLOT + 1, np.uint64)
        held[slot] = pair
        slot[held[slot] != pair] = NO_SLOT
        counts = np.bincount(slot, minlength=NO_SLOT + 1)[:NO_SLOT]
        chosen = np.flatnonzero(counts >= LEAST_PAIRS)
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")[:ROUND_RULES]]
        if counts[chosen].sum() <= LEAST_SAVED * len(symbols):
            break
        name = np.zeros(NO_SLOT + 1, np.uint32)
        name[chosen] = first + len(rules) + np.arange(len(chosen))
        rules = np.concatenate([rules, np.stack([held[chosen] >> np.uint64(32), held[chosen] & np.uint64(0xFFFFFFFF)],
                                                axis=1).astype(np.uint32)])
        new = name[slot]
        at = np.flatnonzero(new)
        starts = np.concatenate([[True], np.diff(at) > 1])  # of runs of overlapping pairs: every other one counts
        run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        symbols[at] = new[at]
        last[at] = last[at + 1]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols, last = symbols[stays], last[stays]
    return symbols, np.diff(np.flatnonzero(last), prepend=-1), rules, first


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Number of ids that each rule stands for."""
    lengths = np.ones(len(rules), np.uint32)
    for k, (a, b) in enumerate(rules.tolist()):
        lengths[k] = (lengths[a - first] if a >= first else 1) + (lengths[b - first] if b >= first else 1)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols``, of whole documents or any part of them, stand for."""
    while len(rule := np.flatnonzero(symbols >= first)):
        pairs = rules[symbols[rule] - first]
        at = rule + np.arange(len(rule))
        symbols = np.repeat(symbols, 1 + (symbols >= first))
        symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def write_token_files(docs: DataFrame, path: str, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Writes the ids of all texts, ``end_id`` after each, in ascending order of id to Parquet files of blocks.

    A block holds whole documents, about BLOCK_IDS ids: its grammar's rules with their expansion lengths, and each
    document's number of symbols.  Null and empty texts have the end id alone; rows without id come first.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def block(number: int, doc_ids: list, parts: list[bytes]) -> dict:
        ids = np.frombuffer(b"".join(parts), "<u4")
        symbols, of_docs, rules, first = compress(ids, np.cumsum([len(p) // 4 for p in parts]))
        return {"shard": TaskContext.get().partitionId(), "block": number, "tokens": len(ids), "first_doc": doc_ids[0],
                "last_doc": doc_ids[-1], "doc_ids": doc_ids,
                "doc_symbols": of_docs.astype("<u4").tobytes(), "first_rule": first, "rules": rules.tobytes(),
                "rule_lengths": rule_lengths(rules, first).tobytes(), "symbols": symbols.tobytes()}

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        number, held, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            ids = batch[id_col].astype(object).where(batch[id_col].notna(), None)
            for doc_id, encoded in zip(ids, encode(batch[text_col])):
                parts.append(encoded + end)
                doc_ids.append(doc_id)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield pd.DataFrame([block(number, doc_ids, parts)])
                    number, held, doc_ids, parts = number + 1, 0, [], []
        if parts:
            yield pd.DataFrame([block(number, doc_ids, parts)])

    (docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col)
     .mapInPandas(blocks, FORMAT.format(id=id_type)).write.parquet(path))


def read_document(spark: SparkSession, path: str, doc_id: object) -> DataFrame:
    """(doc_id, n_tokens, ids) of the documents with that id, from their blocks alone.

    The grammar expands a document's own symbols and no others.
    """
    files = spark.read.parquet(path)
    blocks = files.where((F.col("last_doc") >= F.lit(doc_id)) & (F.col("first_doc").isNull() | (F.col("first_doc") <= F.lit(doc_id))))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                symbols, rules = np.frombuffer(b.symbols, np.uint32), np.frombuffer(b.rules, np.uint32).reshape(-1, 2)
                ends = np.cumsum(np.frombuffer(b.doc_symbols, "<u4"))
                own = [expand(symbols[ends[k - 1] if k else 0:ends[k]], rules, b.first_rule) for k, x in enumerate(b.doc_ids) if x == doc_id]
                yield pd.DataFrame({"doc_id": doc_id, "n_tokens": [len(x) for x in own], "ids": [x.tobytes() for x in own]})

    id_type = files.schema["first_doc"].dataType.simpleString()
    return blocks.mapInPandas(documents, f"doc_id {id_type}, n_tokens long, ids binary")


def read_token_files(spark: SparkSession, path: str, checksum: Callable[[bytes], int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``; start counts all ids before it.

    With ``checksum`` a column of that name takes the place of the ids, which then never leave the tasks that read them.
    """
    last = "ids binary" if checksum is None else "checksum long"
    files = spark.read.parquet(path)
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                symbols, rules = np.frombuffer(b.symbols, np.uint32), np.frombuffer(b.rules, np.uint32).reshape(-1, 2)
                lengths = np.ones(len(symbols), np.int64)
                ruled = symbols >= b.first_rule
                lengths[ruled] = np.frombuffer(b.rule_lengths, np.uint32)[symbols[ruled] - b.first_rule]
                ends = np.cumsum(lengths)[np.cumsum(np.frombuffer(b.doc_symbols, "<u4")) - 1]
                ids, starts = expand(symbols, rules, b.first_rule), np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({
                    "shard": b.shard, "block": b.block, "doc_id": list(b.doc_ids), "in_block": starts,
                    "n_tokens": ends - starts, last.split()[0]: [(checksum or bytes)(ids[x:y].tobytes()) for x, y in zip(starts, ends)]})

    found = files.mapInPandas(documents, f"shard int, block int, doc_id {id_type}, in_block long, n_tokens long, {last}")
    return found.join(block_starts(files), ["shard", "block"]).select(
        "doc_id", (F.col("first") + F.col("in_block")).alias("start"), "n_tokens", found.columns[-1])


def block_starts(files: DataFrame) -> DataFrame:
    """(shard, block, first): the ids before each block, from sums over each shard and then over the shards."""
    def before(window: Window, total: str) -> Column:
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    shards = files.groupBy("shard").agg(F.sum("tokens").alias("all")).select(
        "shard", before(Window.orderBy("shard"), "all").alias("before"))
    return files.select("shard", "block", "tokens").join(shards, "shard").select(
        "shard", "block", (F.col("before") + before(Window.partitionBy("shard").orderBy("block"), "tokens")).alias("first"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files with the byte-level tokenizer and read back: place, length and checksum."""
    path = workspace.run_dir(spark, "llm/token_files")
    write_token_files(corpus_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path, zlib.crc32).withColumnRenamed("checksum", "ids_crc32")
