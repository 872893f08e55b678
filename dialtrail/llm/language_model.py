"""A hierarchical Pitman-Yor language model over all documents, seated by Gibbs sampling.

A word is drawn from the restaurant of its context, the word before it. Context
restaurants share one parent, the restaurant of single words, whose parent is uniform
over the vocabulary. Customers are the training corpus's words; every Gibbs step seats
all customers of the context restaurants again, and the last steps are averaged.

Words are dealt to tasks by hash, and so are contexts. A word's task counts its
customers in every context and knows its share of the parent restaurant. A context's
task gets the counts of all words in it, seats them, and answers each word's task
with the tables of its words. There are ``ROUNDS`` exchanges, in which the parent
follows the tables; counts travel in the first only, and the restaurants' totals in the last. Then
the words' tasks score every word of every document. No task or driver holds all
words or all contexts. All draws follow from hashes of word and context, so the seating does
not depend on the number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtrail.llm.text_arrays import mix, runs, text_bytes, words
from dialtrail.session import ship_package

ROUNDS = 2
DISCOUNT, PARENT_DISCOUNT = 0.8, 0.7
STRENGTH = 1.0
BURN_IN, SAMPLES = 8, 4
EXACT = 256
RUN_BYTES = 1 << 23
END = np.uint64(0x5851F42D4C957F2D)
"""Stands for the end of a text, which is also the context of its first word."""


def dealt(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word or context."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)


def word_blocks(documents: DataFrame, train: Column, parts: int) -> DataFrame:
    """Words of runs of documents, dealt into ``parts`` by hash: one row for each run and part.

    words: distinct words, sorted; counts: how often each follows in befores and
    places; befores point into contexts, places into docs (numbers in the run) and train. The part
    of the text end, which every document has, also gets the run's doc_ids.
    """
    end_part = int(dealt(np.array([END]), parts)[0])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, flags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "row", "train"))
            data, offsets = text_bytes(batch.column("text"))
            for first, last in runs(offsets, RUN_BYTES):
                found, ends = words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                size = np.diff(ends) + 1
                owner = np.repeat(np.arange(len(size)), size)
                tokens = np.full(len(owner), END)
                tokens[np.delete(np.arange(len(owner)), np.cumsum(size) - 1)] = found
                context = np.r_[END, tokens[:-1]]
                part = dealt(tokens, parts)
                order = np.lexsort((context, tokens, part))
                tokens, context, owner, part = tokens[order], context[order], owner[order], part[order]
                out = []
                for one in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
                    kinds, counts = np.unique(tokens[one], return_counts=True)
                    docs, places = np.unique(owner[one], return_inverse=True)
                    contexts, befores = np.unique(context[one], return_inverse=True)
                    pointers = (x.astype(np.uint32 if len(kind) > 65535 else np.uint16) for x, kind in ((befores, contexts), (places, docs)))
                    here = int(part[one[0]])
                    own_ids = ids[first + docs].astype(np.int64) if here == end_part else np.zeros(0)
                    arrays = (kinds, counts.astype(np.uint32), contexts, *pointers, docs.astype(np.uint32), flags[first + docs], own_ids)
                    out.append((here, int(rows[first]), *(a.tobytes() for a in arrays)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], NAMES)

    kind = "part long, run long, " + ", ".join(f"{n} binary" for n in NAMES[2:])
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        train.alias("train"),
        F.col("text").cast("string"),
    )
    return rows.mapInArrow(scan, kind)


NAMES = ["part", "run", "words", "counts", "contexts", "befores", "places", "docs", "train", "doc_ids"]
NO_ID = -(1 << 63)


def _blocks(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each block: the word, place of the context and place of the document of every occurrence; contexts; the documents' columns."""
    for i in range(table.num_rows):
        row = table.slice(i, 1).to_pylist()[0]
        tokens = np.repeat(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.uint32))
        befores, places = (np.frombuffer(row[c], np.uint32 if len(row[c]) == 4 * len(tokens) else np.uint16) for c in ("befores", "places"))
        columns = (np.frombuffer(row["docs"], np.uint32), np.frombuffer(row["train"], bool), row["doc_ids"])
        yield tokens, befores, places, np.frombuffer(row["contexts"], np.uint64), *columns


def pair_code(tokens: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix(tokens + context * np.uint64(0x9E3779B97F4A7C15))


class Customers:
    """Counts of (word, context) pairs in one task."""

    def __init__(self) -> None:
        self.rows = [np.zeros((0, 4), np.uint64)]
        self.waiting = 0

    def add(self, tokens: np.ndarray, context: np.ndarray) -> None:
        codes, first, n = np.unique(pair_code(tokens, context), return_index=True, return_counts=True)
        self.rows.append(np.column_stack([codes, tokens[first], context[first], n.astype(np.uint64)]))
        self.waiting += len(codes)
        if self.waiting > len(self.rows[0]) + 1_000_000:
            self.merge()

    def merge(self) -> np.ndarray:
        rows = np.concatenate(self.rows)
        _, first, kind = np.unique(rows[:, 0], return_index=True, return_inverse=True)
        n = np.bincount(kind, rows[:, 3].astype(float), len(first)).astype(np.uint64)
        rows = rows[first]
        rows[:, 3] = n
        self.rows, self.waiting = [rows], 0
        return rows


def chances_of(codes: np.ndarray, step: int) -> np.ndarray:
    """A number from 0 to 1 for each code and step."""
    return (mix(codes + np.uint64(step + 1) * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(11)) * 2.0**-53


@cache
def log_seatings(n: int, discount: float) -> np.ndarray:
    """Log of the weight of all ways to seat ``n`` customers at 1 to ``n`` tables (generalised Stirling numbers)."""
    if n == 1:
        return np.zeros(1)
    less = log_seatings(n - 1, discount)
    joined = less + np.log(n - 1 - discount * np.arange(1, n))
    return np.logaddexp(np.r_[joined, -np.inf], np.r_[-np.inf, less])


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, chance: np.ndarray) -> np.ndarray:
    """One Gibbs step: seat all customers of every group anew and give the groups' numbers of tables.

    ``fresh`` is a group's weight for a new table and ``chance`` its draw from 0 to 1. Predictions need only the number of tables, so that is
    drawn from its distribution given the customers: exactly for up to ``EXACT`` customers, and
    for more from a normal with the mean and variance of the saddle point (within about 2 %).
    """
    tables = np.ones(len(customers))
    order = np.argsort(customers, kind="stable")
    sizes, starts = np.unique(customers[order], return_index=True)
    for n, own in zip(sizes.tolist(), np.split(order, starts[1:])):
        if 1 < n <= EXACT:
            weights = log_seatings(n, discount) + np.log(fresh[own])[:, None] * np.arange(1, n + 1)
            chances = np.cumsum(np.exp(weights - weights.max(1, keepdims=True)), 1)
            tables[own] = 1 + (chances < chance[own, None] * chances[:, -1:]).sum(1)
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        n, weight = customers[many].astype(float), fresh[many]
        low, high = np.full(len(many), -700.0), np.zeros(len(many))
        for _ in range(60):
            middle = (low + high) / 2
            above = np.log(weight) + np.log(-np.expm1(middle)) + (discount - 1) * middle > np.log(n)
            low, high = np.where(above, middle, low), np.where(above, high, middle)
        rest = np.exp(high)
        mean = -weight / discount * np.expm1(discount * high)
        spread = mean - n * rest / (rest + (1 - discount) * (1 - rest))
        # The draw's last digits are a second draw.
        normal = np.sqrt(-2 * np.log1p(-chance[many])) * np.cos(2 * np.pi * (chance[many] * 2.0**26 % 1))
        tables[many] = np.clip(np.rint(mean + np.sqrt(np.maximum(spread, 0)) * normal), 1, n)
    return tables


def seat_restaurants(customers: np.ndarray, owner: np.ndarray, single: np.ndarray, parent: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean tables of each pair with several customers, and of each restaurant.

    ``owner`` is a pair's restaurant, ``parent`` its word's probability in the parent,
    ``single`` counts the restaurants' words with one customer, and ``codes`` settle the draws.
    """
    tables, mean = np.ones(len(customers)), np.zeros(len(customers))
    for step in range(BURN_IN + SAMPLES):
        every = single + np.bincount(owner, tables, len(single))
        tables = seat(customers, (STRENGTH + DISCOUNT * every[owner]) * parent, DISCOUNT, chances_of(codes, step))
        if step >= BURN_IN:
            mean += tables / SAMPLES
    return mean, single + np.bincount(owner, mean, len(single))


class Words:
    """One part's words: their customers in all contexts, and what they predict once contexts have answered."""

    def __init__(self, blocks: pa.Table, answers: pa.Table | None, parts: int):
        customers, asked = Customers(), [np.zeros(0, np.uint64)]
        for tokens, befores, places, contexts, _, train, _ in _blocks(blocks):
            learnt = train[places]
            customers.add(tokens[learnt], contexts[befores[learnt]])
            asked.append(contexts)
        rows = customers.merge()
        self.parts, self.codes, self.customers = parts, rows[:, 0], rows[:, 3].astype(np.int64)
        self.words, self.word = np.unique(rows[:, 1], return_inverse=True)
        self.count = np.bincount(self.word, self.customers, len(self.words))
        # Contexts and pairs stand in the order of the contexts' parts, in which the answers come.
        self.contexts = np.unique(np.concatenate(asked))
        self.context = np.searchsorted(self.contexts, rows[:, 2])
        part = dealt(self.contexts, parts)
        self.order = np.argsort(part, kind="stable")
        many = np.flatnonzero(self.customers > 1)
        self.many = many[np.argsort(part[self.context[many]], kind="stable")]
        self.ends = np.searchsorted(part[self.order], np.arange(parts + 1))
        self.many_ends = np.searchsorted(part[self.context[self.many]], np.arange(parts + 1))
        self.tables = np.ones(len(rows))
        self.tokens, self.vocabulary, self.served, self.every = 0, len(self.words), float(len(self.words)), 0.0
        if answers is not None:
            answers = answers.sort_by("context_part").to_pydict()
            values = lambda name: np.frombuffer(b"".join(answers[name]), np.float32).astype(float)
            if any(answers["customers"]):
                self.guests_of, self.tables_of = np.zeros(len(self.contexts)), np.zeros(len(self.contexts))
                self.guests_of[self.order], self.tables_of[self.order] = values("customers"), values("tables")
            self.tables[self.many] = values("seated")
            self.tokens, self.vocabulary, self.served = (answers[c][0] for c in ("tokens", "vocabulary", "served"))
            self.every = sum(answers["every"])
        guests = np.bincount(self.word, self.tables, len(self.words))
        fresh = np.full(len(guests), (STRENGTH + PARENT_DISCOUNT * self.served) / (self.vocabulary + 1))
        draws = (seat(np.rint(guests).astype(np.int64), fresh, PARENT_DISCOUNT, chances_of(self.words, step)) for step in range(SAMPLES))
        self.shared = sum(draws) / SAMPLES
        self.gain = guests - PARENT_DISCOUNT * self.shared

    def questions(self, part: int, first: bool) -> pa.Table:
        """One row for each part of contexts: what they need to know about these words, after the first time only what has changed."""
        gain = self.gain[self.word[self.many]].astype(np.float32)
        if first:
            customers = np.bincount(self.context, self.customers, len(self.contexts))[self.order]
            single = np.bincount(self.context, self.customers == 1, len(self.contexts))[self.order]
            place = np.empty(len(self.order), np.int64)
            place[self.order] = np.arange(len(self.order))
            owner, many = place[self.context[self.many]], self.customers[self.many]
            codes = (self.codes[self.many] >> np.uint64(48)).astype(np.uint16)
        totals = (int(self.customers.sum()), len(self.words), float(self.shared.sum()), float(self.tables.sum()))
        out = []
        for k in range(self.parts):
            own, pairs = slice(*self.ends[k : k + 2]), slice(*self.many_ends[k : k + 2])
            known = [b""] * 6
            if first:
                of_contexts = (self.contexts[self.order[own]], customers[own].astype(np.int64), single[own].astype(np.uint32))
                known = [a.tobytes() for a in (*of_contexts, (owner[pairs] - self.ends[k]).astype(np.uint32), many[pairs], codes[pairs])]
            out.append((k, part, *known, gain[pairs].tobytes(), *totals))
        return pa.Table.from_arrays([pa.array(c) for c in zip(*out)], QUESTION)

    def score(self, tokens: np.ndarray, befores: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in training and predictive probability of each word in its context."""
        base = (STRENGTH + PARENT_DISCOUNT * self.served) / (self.vocabulary + 1)
        place = np.searchsorted(self.contexts, contexts)[befores]
        count, gain, own = np.zeros((3, len(tokens)))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
            known = self.words[at] == tokens
            count, gain = np.where(known, self.count[at], 0), np.where(known, self.gain[at], 0)
            codes = pair_code(tokens, contexts[befores])
            pair = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            own = np.where(self.codes[pair] == codes, self.customers[pair] - DISCOUNT * self.tables[pair], 0)
        parent = (gain + base) / (STRENGTH + self.every)
        return count, (own + (STRENGTH + DISCOUNT * self.tables_of[place]) * parent) / (STRENGTH + self.guests_of[place])


QUESTION = ["context_part", "part", "contexts", "customers", "single", "owner", "many", "codes", "gain", "tokens", "vocabulary", "served", "every"]
ANSWER = ["part", "context_part", "customers", "tables", "seated", "tokens", "vocabulary", "served", "every"]
TOTALS = "tokens long, vocabulary long, served double, every double"


def answer(questions: pa.Table, news: pa.Table, last: bool) -> pa.Table:
    """Seat all customers of one part of the contexts; one row for each part of words.

    ``questions`` are those of the first round and ``news`` those of this one.
    """
    asked, news = questions.sort_by("part").to_pydict(), news.sort_by("part").to_pydict()
    arrays = lambda name, kind: [np.frombuffer(x, kind) for x in asked[name]]
    contexts = arrays("contexts", np.uint64)
    ends = np.cumsum([0, *map(len, contexts)])
    kinds, place = np.unique(np.concatenate(contexts), return_inverse=True)
    customers, single = (np.bincount(place, np.concatenate(arrays(*c)), len(kinds)) for c in (("customers", np.int64), ("single", np.uint32)))
    owners = arrays("owner", np.uint32)
    owner = place[np.concatenate([o + at for o, at in zip(owners, ends)]).astype(np.int64)]
    tokens, vocabulary, served, every = (sum(news[c]) for c in QUESTION[-4:])
    gain = np.frombuffer(b"".join(news["gain"]), np.float32)
    parent = (gain + (STRENGTH + PARENT_DISCOUNT * served) / (vocabulary + 1)) / (STRENGTH + every)
    codes = pair_code(np.concatenate(arrays("codes", np.uint16)).astype(np.uint64), kinds[owner])
    seated, tables = seat_restaurants(np.concatenate(arrays("many", np.int64)), owner, single, parent, codes)
    seats, out = np.cumsum([0, *map(len, owners)]), []
    for i, part in enumerate(asked["part"]):
        own = place[ends[i] : ends[i + 1]] if last else place[:0]
        values = (customers[own], tables[own], seated[seats[i] : seats[i + 1]])
        out.append((part, asked["context_part"][i], *(v.astype(np.float32).tobytes() for v in values), tokens, vocabulary, served, float(tables.sum())))
    return pa.Table.from_arrays([pa.array(c) for c in zip(*out)], ANSWER)


def _answer_again(last: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda questions, news: answer(questions, news, last)


SUMS = {"docs": np.uint32, "n": np.uint32, "k": np.uint32, "base": np.float64, "score": np.float64}


def _documents(blocks: list[dict[str, bytes]], tokens: int) -> pa.RecordBatch:
    """The documents of one run with their sums over all parts."""
    ids = np.frombuffer(b"".join(b["doc_ids"] for b in blocks), np.int64)
    columns = {name: np.concatenate([np.frombuffer(b[name], kind) for b in blocks]) for name, kind in SUMS.items()}
    docs = columns.pop("docs")
    sums = [np.bincount(docs, c.astype(float), len(ids)) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(ids), *map(pa.array, sums), pa.array(np.full(len(ids), tokens))], ["doc_id", "n", "k", "base", "score", "tokens"])


def score_documents(documents: DataFrame, train: Column) -> DataFrame:
    """One row for each document: doc_id, n_tokens, n_known, train_tokens, base_score, score and perplexity.

    Tokens are the text's words (ASCII white space divides, A-Z in lower case) and one
    end. The model learns from the documents for which ``train`` holds. score is the
    model's log10 probability of the text; base_score adds 0.1 to each word's training
    count, with one further word for all unknown ones. Null and empty texts consist of
    their end. Repeated rows are scored one by one; an empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = word_blocks(documents, train, parts)

    def ask(words: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        return Words(words, answers, parts).questions(words["part"][0].as_py(), answers is None)

    def score(words: pa.Table, answers: pa.Table) -> pa.Table:
        model, out = Words(words, answers, parts), []
        whole = np.log10(model.tokens + 0.1 * (model.vocabulary + 1))
        for run, (tokens, befores, places, contexts, docs, _, ids) in zip(words["run"].to_pylist(), _blocks(words)):
            count, chance = model.score(tokens, befores, contexts)
            sums = [np.bincount(places, x, len(docs)) for x in (np.ones(len(places)), count > 0, np.log10(count + 0.1) - whole, np.log10(chance))]
            out.append((run, model.tokens, ids, *(x.astype(kind).tobytes() for x, kind in zip([docs, *sums], SUMS.values()))))
        return pa.Table.from_arrays([pa.array(c) for c in zip(*out)], ["run", "tokens", "doc_ids", *SUMS])

    question = "context_part long, part long, " + ", ".join(f"{n} binary" for n in QUESTION[2:-4]) + f", {TOTALS}"
    reply = "part long, context_part long, customers binary, tables binary, seated binary, " + TOTALS
    asked = blocks.groupBy("part").applyInArrow(lambda words: ask(words), question)
    answers = asked.groupBy("context_part").applyInArrow(lambda first: answer(first, first, ROUNDS == 1), reply)
    for turn in range(2, ROUNDS + 1):
        news = blocks.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(lambda words, answers: ask(words, answers), question)
        both = asked.groupBy("context_part").cogroup(news.groupBy("context_part"))
        answers = both.applyInArrow(_answer_again(turn == ROUNDS), reply)
    sums = "run long, tokens long, doc_ids binary, " + ", ".join(f"{n} binary" for n in SUMS)
    scored = blocks.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, tokens = None, [], 0
        for batch in batches:
            for block in batch.to_pylist():
                if block["run"] != run and held:
                    yield _documents(held, tokens)
                    held = []
                run, tokens = block["run"], block["tokens"]
                held.append(block)
        if held:
            yield _documents(held, tokens)

    kind = "doc_id long, n double, k double, base double, score double, tokens long"
    sums = scored.repartition("run").sortWithinPartitions("run").mapInArrow(add, kind)
    return sums.select(
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
        F.col("n").cast("long").alias("n_tokens"),
        F.col("k").cast("long").alias("n_known"),
        F.col("tokens").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n")).alias("perplexity"),
    )
