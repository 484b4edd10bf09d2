"""A word-pair language model with Katz backoff.

A word's probability after another one comes from the count of the pair, with
small counts discounted by Good-Turing.  What the discounts free goes to words
never seen after that context, in proportion to their probability without it,
scaled so that all probabilities of a context add up to one.  Words never seen
at all share what Good-Turing leaves them.

Every word and every pair has an entry of its own.  The table of entries grows
with the corpus and is kept as files.  Each token first gets the probability of
a word never seen, and each entry says what to add where the word or the pair is
known.  A token is the context of exactly one other, so the entry of a word also
holds its weight as a context.  The most frequent entries, at most FREQUENT, are
sent to all tasks; only tokens that need another entry look for it in its bucket.

There are far more pairs than texts, so they are dealt out in cells: a row holds
all that one batch has for one bucket of keys, as packed numbers.  That takes
about half the disk of a row for each pair.

Words are the runs between ASCII white space with A-Z lowered; each text ends
with an end token, which is also the context of the first word.  A null text is
empty.  Words, pairs, and texts while they are scored, are told apart by 64-bit
hashes; within a bucket of entries, by 48 bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.word_arrays import batch_words, slices
from courtside.session import scratch_folder, short_lived_shuffles

DISCOUNTED = 5
FREQUENT = 2_000_000
COMMON = 200_000  # words whose values are sent to all tasks while the entries are made
BUCKETS = 16  # at least
BUCKET_BYTES = 8_000_000  # of text whose pairs are counted together
BUCKET_ENTRIES = 1_500_000
TEXTS_AT_ONCE = 2_000
SCORED_AT_ONCE = 1_000

KINDS = {"key": np.int64, "score": np.float32, "base": np.float64}
PAIRS = "context long, word long, count long"
PAIR_CELLS = "bucket int, context binary, word binary, count binary"
ENTRY_CELLS = "sent boolean, bucket int, key binary, score binary, base binary"
LOOKUP_CELLS = "bucket int, key binary, text binary, row binary, sums binary"
TOTALS = "row long, texts long, n_tokens long, n_known long, base_score double, score double"
SUMS = pa.schema([(name, pa.int64()) for name in ("row", "texts", "n_tokens", "n_known")] + [(name, pa.float64()) for name in ("base_score", "score")])


def discounts(count_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's factor for counts 0 to DISCOUNTED + 1, the last for all larger ones; 1 where Good-Turing gives none below 1."""
    n = [count_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    factors = np.ones(DISCOUNTED + 2)
    if n[1]:
        tail = (DISCOUNTED + 1) * n[-1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            if n[r] and tail < 1:
                found = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
                factors[r] = found if 0 < found < 1 else 1.0
    return factors


def discounted(count: Column, factors: np.ndarray) -> Column:
    table = F.array(*map(F.lit, factors.tolist()))
    return count * F.get(table, F.least(count, F.lit(DISCOUNTED + 1)).cast("int"))


def counts_of_counts(table: DataFrame) -> dict[int, int]:
    """How many rows have each ``count``; different counts are few even in a large corpus."""
    return {row["count"]: row["rows"] for row in table.groupBy("count").agg(F.count("*").alias("rows")).collect()}


def least_count(room: int, *tables: dict[int, int]) -> int:
    """The lowest count whose rows, with all above it, are no more than ``room``."""
    counts = sorted({count for table in tables for count in table}, reverse=True)
    least = 1 + max([*counts, 0])
    for count in counts:
        room -= sum(table.get(count, 0) for table in tables)
        if room < 0:
            break
        least = count
    return least


def word_keys(words: pa.LargeStringArray) -> np.ndarray:
    """The XXH64 of each word."""
    texts = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    return np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), texts), np.uint64, len(texts)).view(np.int64)


END = word_keys(pa.array([" "], pa.large_string()))[0]  # no word is a space


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The context's key turned by one bit, so that order matters, and mixed with the word's."""
    bits = context.view(np.uint64)
    return (bits << np.uint64(1) | bits >> np.uint64(63)).view(np.int64) ^ word


def pair_key(context: str, word: str) -> Column:
    """The same as ``pair_keys``, of two columns."""
    return F.shiftleft(context, 1).bitwiseOR(F.shiftrightunsigned(context, 63)).bitwiseXOR(F.col(word))


def cells(keys: np.ndarray, buckets: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row for each bucket that has keys, with its part of every column as bytes; the order is kept."""
    bucket = ((keys.view(np.uint64) >> np.uint64(48)) % np.uint64(buckets)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    parts = list(zip(starts, np.append(starts[1:], len(keys))))
    return {"bucket": pa.array(found, pa.int32())} | {
        name: pa.array([values[order[start:end]].tobytes() for start, end in parts], pa.binary()) for name, values in columns.items()}


def short_keys(keys: np.ndarray) -> np.ndarray:
    """The lower 48 bits of each key, as bytes; the upper ones have chosen the bucket."""
    return keys.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6]


def long_keys(short: bytes) -> np.ndarray:
    keys = np.zeros((len(short) // 6, 8), np.uint8)
    keys[:, :6] = np.frombuffer(short, np.uint8).reshape(-1, 6)
    return keys.view("<i8").ravel()


def by_key(table: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The table sorted by key; the given one is used up, so that no column is held twice for long."""
    order = np.argsort(table["key"])
    return {name: table.pop(name)[order] for name in list(table)}


def find(table: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a table sorted by key, and whether it is there."""
    at = np.searchsorted(table["key"], keys)
    hit = np.append(table["key"], 0)[at] == keys
    hit[at == len(table["key"])] = False
    return at, hit


def answers(batches):
    """Sums for each text of what its keys add, and those that are there already.

    Cells come by bucket, those with entries before those that ask.
    """
    bucket, entries, table = None, [], None
    for cell in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
        if cell["sums"] is not None:
            yield pa.ipc.read_record_batch(pa.py_buffer(cell["sums"]), SUMS)
            continue
        if cell["bucket"] != bucket:
            bucket, entries, table = cell["bucket"], [], None
        if cell["row"] is None:
            key = long_keys(cell["key"])
            base = np.zeros(len(key)) if cell["base"] is None else np.frombuffer(cell["base"], KINDS["base"])
            entries.append((key, np.frombuffer(cell["score"], KINDS["score"]), base))
            continue
        if table is None:
            table = {name: np.concatenate([np.empty(0, kind), *(part[i] for part in entries)]) for i, (name, kind) in enumerate(KINDS.items())}
            entries = []
            table = by_key(table)
        at, hit = find(table, long_keys(cell["key"]))
        if hit.any():
            at, text = at[hit], np.frombuffer(cell["text"], np.uint16)[hit]
            starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            base, none = table["base"][at], np.zeros(len(starts), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
                np.frombuffer(cell["row"], np.int64)[text[starts]], none, none, np.add.reduceat((base > 0).astype(np.int64), starts), np.add.reduceat(base, starts),
                np.add.reduceat(table["score"][at].astype(float), starts))], schema=SUMS)


@dataclass
class Tokens:
    """A batch's tokens, ends included."""

    distinct: np.ndarray  # keys of the different words, the end last
    place: np.ndarray     # for each token, its place among them
    pair: np.ndarray
    text: np.ndarray


def batch_tokens(texts: pa.Array) -> Tokens:
    words = batch_words(texts, lower=True)
    distinct = np.append(word_keys(words.distinct), END)
    place = np.insert(words.places, words.ends, len(distinct) - 1)
    sizes = np.diff(np.append(0, words.ends)) + 1
    return Tokens(distinct, place, pair_keys(distinct[contexts(place, distinct)], distinct[place]), np.repeat(np.arange(len(sizes)), sizes))


def contexts(place: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The place of the token before each one; the first follows an end."""
    return np.append(len(distinct) - 1, place)[:-1]


@dataclass
class BackoffModel:
    entries: DataFrame             # cells of key, score, base: what a known word or pair adds
    buckets: int
    train_tokens: int
    unseen: float                  # log10 probability of a word never seen
    base: float                    # log10 of its add-a-half estimate
    frequent: dict[str, np.ndarray]

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return ``doc`` (the row as a struct), ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""
        spark = docs.sparkSession
        # Copies of a text share a row number; what is found for all of them is divided by their count.
        rows = docs.select(F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                           F.col(text_column).alias("text"))
        shared = spark.sparkContext.broadcast(self.frequent)
        unseen, base, buckets = self.unseen, self.base, self.buckets

        def look_up(batches):
            frequent = shared.value
            for batch in (b.slice(at, SCORED_AT_ONCE) for b in batches for at in range(0, b.num_rows, SCORED_AT_ONCE)):
                row = batch["row"].to_numpy()
                tokens = batch_tokens(batch["text"])
                order = np.argsort(tokens.pair)
                pairs, texts = tokens.pair[order], tokens.text[order]
                (word_at, word_hit), (at, hit) = find(frequent, tokens.distinct), find(frequent, pairs)

                def total(name, start):
                    gains = np.full(len(tokens.distinct), start, float)
                    gains[word_hit] += frequent[name][word_at[word_hit]]
                    return np.bincount(tokens.text, gains[tokens.place], len(row))

                known = word_hit[tokens.place]
                sums = pa.RecordBatch.from_arrays([pa.array(column) for column in (
                    row, np.ones(len(row), np.int64), np.bincount(tokens.text, minlength=len(row)), np.bincount(tokens.text[known], minlength=len(row)),
                    total("base", base), total("score", unseen) + np.bincount(texts[hit], frequent["score"][at[hit]], len(row)))], schema=SUMS)
                keys, asking = np.append(tokens.distinct[tokens.place[~known]], pairs[~hit]), np.append(tokens.text[~known], texts[~hit])
                order = np.argsort(asking.astype(np.uint16), kind="stable")
                keys = keys[order]
                asked = cells(keys, buckets, key=short_keys(keys), text=asking[order].astype(np.uint16))
                count = len(asked["bucket"])
                yield pa.RecordBatch.from_pydict(asked | {"row": pa.array([row.tobytes()] * count, pa.binary()), "sums": pa.nulls(count, pa.binary())})
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([row[0] % buckets], pa.int32()), "key": pa.nulls(1, pa.binary()), "text": pa.nulls(1, pa.binary()),
                                                  "row": pa.nulls(1, pa.binary()), "sums": pa.array([sums.serialize().to_pybytes()], pa.binary())})

        asked = self.entries.unionByName(rows.select("row", "text").mapInArrow(look_up, LOOKUP_CELLS), allowMissingColumns=True)
        asked = asked.repartition("bucket").sortWithinPartitions("bucket", F.col("row").isNotNull())
        sums = asked.mapInArrow(answers, TOTALS).groupBy("row").agg(*(
            (F.sum(name) / F.sum("texts")).cast(kind).alias(name)
            for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))))
        return rows.select("row", "doc").join(sums, "row").drop("row")


def count_pairs(docs: DataFrame, text_column: str) -> DataFrame:
    """How often each word follows each context."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    buckets = max(BUCKETS, size // BUCKET_BYTES)

    def of_texts(batches):
        for part in (part for batch in batches for part in slices(batch["text"], TEXTS_AT_ONCE)):
            tokens = batch_tokens(part)
            pairs, first, times = np.unique(tokens.pair, return_index=True, return_counts=True)
            before = contexts(tokens.place, tokens.distinct)[first]
            order = np.argsort(before)  # equal neighbours compress well
            yield pa.RecordBatch.from_pydict(cells(
                pairs[order], buckets, context=tokens.distinct[before[order]], word=tokens.distinct[tokens.place[first[order]]],
                count=times[order].astype(np.int32)))

    def of_bucket(table: pa.Table) -> pa.Table:
        context, word, count = (np.frombuffer(b"".join(table[name].to_pylist()), kind)
                                for name, kind in (("context", np.int64), ("word", np.int64), ("count", np.int32)))
        _, first, pair = np.unique(pair_keys(context, word), return_index=True, return_inverse=True)
        count = np.bincount(pair, count).astype(np.int64)
        order = np.argsort(context[first])
        return pa.table({"context": context[first[order]], "word": word[first[order]], "count": count[order]})

    dealt = docs.select(F.col(text_column).alias("text")).mapInArrow(of_texts, PAIR_CELLS)
    return dealt.groupBy("bucket").applyInArrow(of_bucket, PAIRS)


def fit(docs: DataFrame, folder: str, text_column: str = "text") -> BackoffModel:
    """Count all words and pairs of the given texts; the entries go to ``folder``, which all executors must reach."""
    spark = docs.sparkSession
    with short_lived_shuffles(spark), scratch_folder(spark, "backoff-counts") as scratch:
        return weigh(count_pairs(docs, text_column), scratch, folder)


def weigh(pairs: DataFrame, scratch: str, folder: str) -> BackoffModel:
    """Make the entries from the counts of all pairs; tables needed only meanwhile go to ``scratch``."""
    spark = pairs.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{scratch}/{name}")
        return spark.read.schema(table.schema).parquet(f"{scratch}/{name}")

    pairs = stored(pairs, "pairs")
    words = stored(pairs.groupBy("word").agg(F.sum("count").alias("count")), "words")
    of_pairs, of_words = counts_of_counts(pairs), counts_of_counts(words)
    tokens = sum(c * n for c, n in of_words.items())

    # Words never seen weigh as much as those seen once.
    factors = discounts(of_words)
    new = max(of_words.get(1, 0), 1)
    weights = new + sum(c * n * float(factors[min(c, DISCOUNTED + 1)]) for c, n in of_words.items())

    def single(count: str) -> Column:
        return discounted(F.col(count), factors) / weights

    least = least_count(COMMON, of_words)

    def with_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
        """Join values by word; those of common words, which many rows share, are sent to all tasks."""
        common, others = F.broadcast(values.where(F.col("times") >= least)), values.where(F.col("times") < least)
        return rows.join(common, key).unionByName(rows.join(common.select(key), key, "left_anti").join(others, key)).drop("times")

    pairs = pairs.withColumn("left", discounted(F.col("count"), discounts(of_pairs)))
    pairs = with_values(pairs, words.select("word", F.col("count").alias("times"), single("count").alias("single")), "word")
    by_context = pairs.groupBy("context").agg(F.sum("count").alias("times"), F.sum("left").alias("left"), F.sum("single").alias("seen"))
    # Where no count was discounted, one more occurrence makes room.
    total = F.col("times") + F.when(F.col("times") - F.col("left") < 1e-9 * F.col("times"), 1).otherwise(0)
    backoff = (1 - F.col("left") / total) / F.greatest(1 - F.col("seen"), F.lit(new / weights))
    by_context = stored(by_context.select("context", "times", total.alias("total"), backoff.alias("backoff")), "contexts")

    gain = F.log10(F.col("left") / F.col("total") / F.col("backoff") / F.col("single"))
    entries = with_values(pairs, by_context, "context").select(
        pair_key("context", "word").alias("key"), "count", gain.cast("float").alias("score"), F.lit(0.0).alias("base"))
    entries = entries.union(by_context.select(
        "context", "times", F.log10(single("times") * (weights / new) * F.col("backoff")).cast("float"), F.log10(2 * F.col("times") + 1)))

    least_sent = least_count(FREQUENT, of_pairs, of_words)
    buckets = max(BUCKETS, (sum(of_pairs.values()) + sum(of_words.values())) // BUCKET_ENTRIES)

    def pack(batches):
        for batch in batches:
            sent, word = batch["count"].to_numpy() >= least_sent, batch["base"].to_numpy() > 0
            for chosen, rows in ((True, sent), (False, ~sent & word), (False, ~sent & ~word)):
                table = {name: batch[name].to_numpy()[rows] for name in KINDS}
                key = table.pop("key")
                packed = cells(key, 1 if chosen else buckets, key=key if chosen else short_keys(key), **table)
                if not chosen and not table["base"].any():  # pairs add nothing to it
                    packed["base"] = pa.nulls(len(packed["bucket"]), pa.binary())
                yield pa.RecordBatch.from_pydict({"sent": np.full(len(packed["bucket"]), chosen)} | packed)

    entries.mapInArrow(pack, ENTRY_CELLS).write.partitionBy("sent").parquet(f"{folder}/entries")
    entries = spark.read.schema(ENTRY_CELLS).parquet(f"{folder}/entries")
    top = entries.where("sent").toArrow()
    frequent = by_key({name: np.frombuffer(b"".join(cell.as_buffer() for cell in top[name]), kind) for name, kind in KINDS.items()})
    return BackoffModel(entries.where("not sent").drop("sent"), buckets, tokens, float(np.log10(new / weights)),
                        float(np.log10(0.5 / (tokens + 0.5 * (sum(of_words.values()) + 1)))), frequent)
