"""Language-model scores of whole texts: causal self-attention over subword ids.

A text is its lower-cased words and an end token.  Words are spelled in subwords; the
attention model gives each subword's class from the ones before it, and the class gives the
subword by its share in the whole training part.  A text is cut into windows that overlap, so
each subword is scored once, with context, in batches with a causal mask.

A word's probability is the mean of what the attention model and the word counts of the whole
training part give it.  Those counts are gathered with Spark: every block of documents numbers
its distinct words, counts meet by word hash, and go back to the blocks that asked.

The attention weights start from a fit on ``start_rows`` texts.  Then every partition trains
them on all of its training texts, in rounds after which the partitions' weights are averaged.

Defined results: null and empty texts are the end token alone; repeated rows score alike and
count as often as they come; without training rows all counts are 0; an empty table gives
an empty result; other columns are ignored.  U+2581 is spelled as an underscore.
"""

from __future__ import annotations

import copy
import functools
import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches, raw_texts_of
from canopy.llm.vocabulary import ChunkTable
from canopy.session import materialize

CLASSES, SINGLE, WIDTH, UNITS = 256, 224, 16, 32
#: Weights of attention and of classes are squares plus this, over their sum.
_FLOOR = np.float32(0.05)
#: A window's length, and how many of its first subwords are context that is scored elsewhere.
SPAN, CONTEXT = 48, 16
_END_HASH = 1
#: Which places each scored place may look at, and which places are scored.
_CAUSAL = np.tri(SPAN, dtype=np.float32)[CONTEXT:]
_SCORED = np.arange(SPAN) >= CONTEXT


class Speller:
    """Subword ids of words; the id after the vocabulary's last one ends a text."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.end = self.model.get_piece_size()
        self.words = ChunkTable(self._word)
        self.starts = np.array([self.model.id_to_piece(i).startswith("▁") for i in range(self.end)] + [True])

    def _word(self, word: bytes) -> bytes:
        ids = self.model.encode(word.decode().replace("▁", "_"))
        return np.array(ids, np.int32).tobytes()

    def spell(self, words: list[bytes]) -> np.ndarray:
        """Ids of all words and the end."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)) + np.int32(self.end).tobytes(), np.int32)


class WordNumbers(dict):
    """Numbers distinct words as they come; ``new`` lists those since it was last emptied."""

    def __init__(self) -> None:
        super().__init__({None: 0})  # the end of a text
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


@functools.lru_cache(maxsize=1)
def speller(path: str) -> Speller:
    """The speller for the model at ``path``, loaded once per Python process."""
    return Speller(path)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (windows, SPAN) in the joined texts, and which of them lie in the window's text."""
    step = SPAN - CONTEXT
    counts = -(-lengths // step)
    starts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = (number * step - CONTEXT)[:, None] + np.arange(SPAN)
    return places + starts[text][:, None], (places >= 0) & (places < lengths[text][:, None])


@dataclass
class AttentionModel:
    """One causal attention layer over subword classes, and the subwords' shares in their class.

    ``starts`` marks the subwords that begin a word, and the end of a text.
    """

    class_of: np.ndarray
    share: np.ndarray
    weights: dict[str, np.ndarray]
    starts: np.ndarray

    def forward(self, classes: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
        """All layers' outputs for windows of preceding classes; ``inside`` marks real places."""
        w = self.weights
        x = w["class"][classes] + w["place"]
        asking = x[:, CONTEXT:]
        q, k, v = asking @ w["query"], x @ w["key"], x @ w["value"]
        match = q @ k.transpose(0, 2, 1)
        match += 1
        focus = match * match
        focus += _FLOOR
        focus *= _CAUSAL
        if not inside[:, :CONTEXT].all():
            focus *= (inside | _SCORED)[:, None]  # places before the text are no context
        total = focus @ np.ones((SPAN, 1), np.float32)
        state = (asking + focus @ v / total).reshape(-1, WIDTH)
        units = np.ones((len(state), UNITS + 1), np.float32)  # the last one carries the classes' bias
        np.maximum(state @ w["hidden"] + w["hidden_bias"], 0, out=units[:, :-1])
        return {"x": x, "q": q, "k": k, "v": v, "match": match, "focus": focus, "total": total, "state": state, "units": units}

    def log_probability(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each id in texts of the given lengths, joined: its natural log probability, and that of any start of a word there."""
        found, starting = self.share[ids], np.ones(len(ids), np.float32)
        begun = np.bincount(self.class_of, self.share * self.starts, CLASSES).astype(np.float32)
        out = np.ascontiguousarray(self.weights["out"].T)
        squares = self.weights["out"] @ out  # gives the sum over all classes without visiting them
        begun_squares = self.weights["out"] * begun @ out
        classes = self.class_of[ids]
        before = _preceding(classes, lengths)
        places, inside = windows(lengths)
        for at in range(0, len(places), 64):
            place, real = places[at : at + 64], inside[at : at + 64]
            scored = np.flatnonzero(real[:, CONTEXT:])
            units = self.forward(before[np.where(real, place, 0)], real)["units"][scored]
            target = place[:, CONTEXT:].ravel()[scored]
            chosen = np.einsum("nu,nu->n", units, out[classes[target]]) ** 2 + _FLOOR
            total = np.einsum("nu,nu->n", units @ squares, units) + CLASSES * _FLOOR
            found[target] *= chosen / total
            starting[target] = (np.einsum("nu,nu->n", units @ begun_squares, units) + begun.sum() * _FLOOR) / total
        return np.log(found), np.log(starting)

    def word_log_probability(self, ids: np.ndarray, pieces: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Log10 probability of each word (or end) after those before it.

        ``pieces`` has the number of ids of each word, ``words`` the number of words of each text with its end.
        A word is its subwords and the chance that another word, or the end, follows rather than
        more of the same word; as a word is sure to start, its first subword is one of those that can.
        """
        firsts, ends = np.cumsum(pieces) - pieces, np.cumsum(words)
        found, starting = self.log_probability(ids, np.add.reduceat(pieces, ends - words))
        starting = starting[firsts]
        following = np.append(starting[1:], 0)
        following[ends - 1] = 0
        return (np.add.reduceat(found, firsts) - starting + following) / np.log(10)


def _preceding(classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The class before each subword; a text begins after an end."""
    before = np.empty_like(classes)
    before[1:] = classes[:-1]
    before[np.cumsum(lengths) - lengths] = 0
    return before


def _sums(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    width = rows.shape[1]
    places = (classes[:, None] * width + np.arange(width)).ravel()
    return np.bincount(places, rows.ravel(), CLASSES * width).reshape(CLASSES, width).astype(np.float32)


def _slopes(model: AttentionModel, before: np.ndarray, target: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss over a batch of windows."""
    w, step = model.weights, model.forward(before, real)
    units, classes, scored = step["units"], target[:, CONTEXT:].ravel(), real[:, CONTEXT:].ravel()
    out = w["out"].T[classes]
    spread = units @ (w["out"] @ w["out"].T)  # gives the slope over all classes without visiting them
    each = scored * np.float32(2 / max(scored.sum(), 1))
    over = (each / (np.einsum("nu,nu->n", spread, units) + CLASSES * _FLOOR))[:, None]
    strength = np.einsum("nu,nu->n", units, out)
    chosen = (each * strength / (strength**2 + _FLOOR))[:, None]
    g = {"out": units.T @ (units * over) @ w["out"] - _sums(units * chosen, classes).T}
    units = ((spread * over - out * chosen) * (units > 0))[:, :-1]
    g |= {"hidden": step["state"].T @ units, "hidden_bias": units.sum(axis=0)}
    state = (units @ w["hidden"].T).reshape(len(before), -1, WIDTH)
    focus = step["focus"] / step["total"]
    pull = state @ step["v"].transpose(0, 2, 1)
    pull -= (pull * focus).sum(axis=2, keepdims=True)
    pull /= step["total"]
    pull *= 2
    pull *= step["match"]
    pull *= step["focus"] > 0
    x = np.zeros_like(step["x"])
    x[:, CONTEXT:] = state
    parts = {"query": pull @ step["k"], "key": pull.transpose(0, 2, 1) @ step["q"], "value": focus.transpose(0, 2, 1) @ state}
    for name, part in parts.items():
        seen = slice(CONTEXT, None) if name == "query" else slice(None)
        g[name] = step["x"][:, seen].reshape(-1, WIDTH).T @ part.reshape(-1, WIDTH)
        x[:, seen] += part @ w[name].T
    g["place"] = x.sum(axis=0)
    g["class"] = _sums(x.reshape(-1, WIDTH), before.ravel())
    return g


class Trainer:
    """Adam steps on an attention model, whose state can be averaged with that of others."""

    def __init__(self, model: AttentionModel):
        self.model = model
        self.first, self.second = ({name: np.zeros_like(w) for name, w in model.weights.items()} for _ in range(2))

    def step(self, before: np.ndarray, target: np.ndarray, real: np.ndarray, rate: float) -> None:
        weights, first, second = self.model.weights, self.first, self.second
        for name, slope in _slopes(self.model, before, target, real).items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope**2 - second[name])
            weights[name] = (weights[name] - rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)

    def state(self) -> np.ndarray:
        return np.concatenate([part[name].ravel() for part in (self.model.weights, self.first, self.second) for name in self.first])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for part in (self.model.weights, self.first, self.second):
            for name in self.first:
                shape, size = part[name].shape, part[name].size
                part[name] = state[at : at + size].reshape(shape).astype(np.float32)
                at += size


def fit_attention(texts: list[np.ndarray], counts: np.ndarray, starts: np.ndarray, steps: int = 1500, batch: int = 64) -> Trainer:
    """Fit on the subword ids of ``texts``; ``counts`` has all training texts' ids, the last of which ends a text."""
    size = len(counts)
    counts = counts + 0.05
    end = counts[size - 1] + 1
    counts[size - 1] += counts.sum()  # the end comes first, and so has class 0
    order = np.argsort(-counts, kind="stable")
    counts[size - 1] = end
    class_of = np.zeros(size, np.int64)
    class_of[order[:SINGLE]] = np.arange(SINGLE)
    rest = np.cumsum(counts[order[SINGLE:]])
    class_of[order[SINGLE:]] = SINGLE + np.minimum(rest / rest[-1] * (CLASSES - SINGLE), CLASSES - SINGLE - 1).astype(int)
    share = (counts / np.bincount(class_of, counts, CLASSES)[class_of]).astype(np.float32)
    random = np.random.default_rng(5)
    normal = lambda *shape: random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    weights = {
        "class": normal(CLASSES, WIDTH) * 16, "place": np.zeros((SPAN, WIDTH), np.float32), "query": normal(WIDTH, WIDTH) / 4,
        "key": normal(WIDTH, WIDTH) / 4, "value": normal(WIDTH, WIDTH), "hidden": normal(WIDTH, UNITS),
        "hidden_bias": np.zeros(UNITS, np.float32), "out": normal(UNITS + 1, CLASSES) * np.float32(0.1),
    }
    weights["out"][-1] = np.sqrt(CLASSES * np.bincount(class_of, counts, CLASSES) / counts.sum())
    trainer = Trainer(AttentionModel(class_of, share, weights, starts))
    if not texts:
        return trainer
    ids, lengths = np.concatenate(texts), np.array(list(map(len, texts)))
    classes = class_of[ids]
    before, (places, inside) = _preceding(classes, lengths), windows(lengths)
    for step in range(1, steps + 1):
        rows = random.integers(0, len(places), batch)
        place = np.where(inside[rows], places[rows], 0)
        rate = 0.01 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        trainer.step(before[place], classes[place], inside[rows], rate)
    return trainer


def count_subwords(texts: DataFrame, path: str) -> np.ndarray:
    """How often each subword id and the end occur in all of ``texts`` (text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell, words = speller(path), Counter()
        counts = np.zeros(spell.end + 1, np.int64)

        def spelled() -> None:
            ids = [spell.words[word] for word in words]
            times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), [len(i) // 4 for i in ids])
            np.add.at(counts, np.frombuffer(b"".join(ids), np.int32), times)
            words.clear()

        for batch in batches:
            counts[spell.end] += batch.num_rows
            for text in raw_texts_of(batch.column(0)):
                words.update(text.lower().split())
                if len(words) > 500_000:
                    spelled()
        spelled()
        known = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(counts[known])], names=["id", "n"])

    each = map_batches(texts.select("text"), counted, "id bigint, n bigint")
    rows = each.groupBy("id").agg(F.sum("n").alias("n")).toPandas()  # at most one row per vocabulary entry
    counts = np.zeros(speller(path).end + 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def train_on_all(texts: DataFrame, trainer: Trainer, path: str, rounds: int = 4, rate: float = 0.002, batch: int = 64) -> None:
    """Go on training with every row of ``texts`` (doc_id, text), each in one of the rounds.

    In a round each partition trains from the same state; the states are then averaged,
    weighted by what they were trained on.
    """

    def train_round(turn: int) -> None:
        shared = texts.sparkSession.sparkContext.broadcast(trainer)

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, spell, random, seen = copy.deepcopy(shared.value), speller(path), np.random.default_rng(turn), 0
            class_of = own.model.class_of.astype(np.uint8)
            words = ChunkTable(lambda word: class_of[np.frombuffer(spell.words[word], np.int32)].tobytes())
            end = class_of[spell.end :].tobytes()
            for rows in batches:
                for at in range(0, rows.num_rows, 1000):
                    found = [b"".join(map(words.__getitem__, t.lower().split())) + end for t in raw_texts_of(rows.column(0).slice(at, 1000))]
                    lengths = np.array(list(map(len, found)))
                    classes = np.frombuffer(b"".join(found), np.uint8).astype(np.int64)
                    before, (places, inside) = _preceding(classes, lengths), windows(lengths)
                    for part in np.array_split(random.permutation(len(places)), -(-len(places) // batch)):
                        place = np.where(inside[part], places[part], 0)
                        own.step(before[place], classes[place], inside[part], rate * (1 - turn / rounds))
                    seen += int(lengths.sum())
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([own.state().tobytes()])], names=["n", "state"])

        rows = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        total, seen = 0.0, 0
        # the states come one partition at a time, so the number of them doesn't matter
        for row in materialize(map_batches(rows, trained, "n bigint, state binary"), "model_states").toLocalIterator():
            total = total + row["n"] * np.frombuffer(row["state"], np.float32).astype(float)
            seen += row["n"]
        if seen:
            trainer.restore(total / seen)
        shared.unpersist()

    for turn in range(rounds):
        train_round(turn)


def _score_blocks(docs: DataFrame, model: AttentionModel, path: str, block_words: int) -> DataFrame:
    """Documents with their words as numbers, and each block's table of distinct words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # CLASSES x WIDTH weights and one share per subword

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, spell = shared.value, speller(path)
        block = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        hashes, counts = [np.array([_END_HASH])], np.zeros(0, np.int64)
        numbers, ids = WordNumbers(), np.array([spell.end], np.int32)
        sizes = np.ones(1, np.int64)

        def scored(doc_ids: list, trains: list[bool], texts: list[list[bytes]]) -> None:
            nonlocal ids, sizes, counts
            lengths = np.array([len(words) + 1 for words in texts])
            words = itertools.chain.from_iterable(itertools.chain(words, (None,)) for words in texts)
            codes = np.fromiter(map(numbers.__getitem__, words), np.uint32, lengths.sum())
            spelled = [spell.words[word] for word in numbers.new]
            hashes.append(np.array([xxhash.xxh3_64_intdigest(word) for word in numbers.new], np.uint64).view(np.int64))
            numbers.new.clear()
            ids = np.concatenate([ids, np.frombuffer(b"".join(spelled), np.int32)])
            sizes = np.concatenate([sizes, np.array([len(s) // 4 for s in spelled], np.int64)])
            counts = np.concatenate([counts, np.zeros(len(sizes) - len(counts), np.int64)])
            counts += np.bincount(codes[np.repeat(trains, lengths)], minlength=len(counts))

            ends = np.cumsum(lengths)
            of_word = sizes[codes]
            firsts = np.cumsum(of_word) - of_word
            places = np.repeat((np.cumsum(sizes) - sizes)[codes] - firsts, of_word)
            places += np.arange(len(places))
            exact = model.word_log_probability(ids[places], of_word, lengths)
            values = exact.astype(np.float16)  # rounded down, so that probabilities never add up to more than 1
            values = np.where(values > exact, np.nextafter(values, np.float16(-np.inf)), values)
            for doc_id, n, end in zip(doc_ids, lengths.tolist(), ends.tolist()):
                rows.append((doc_id, n, codes[end - n : end].astype("<u4").tobytes(), values[end - n : end].tobytes()))

        def cut() -> Iterator[pa.RecordBatch]:
            nonlocal block, numbers, ids, sizes, counts
            for at in range(0, len(rows), 1000):
                part = rows[at : at + 1000]
                yield batch_of(len(part), *zip(*part), None, None, None)
            words = np.concatenate(hashes)
            for at in range(0, len(words), 10_000):
                yield batch_of(1, None, None, None, None, [at], [words[at : at + 10_000]], [counts[at : at + 10_000]])
            block += 1
            rows.clear()
            del hashes[1:]
            numbers, ids, sizes, counts = WordNumbers(), ids[:1], sizes[:1], counts[:0]

        def batch_of(n: int, *columns: object) -> pa.RecordBatch:
            arrays = [pa.nulls(n, t) if c is None else pa.array(c, t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays([pa.array([block] * n, pa.int64()), *arrays], names=names)

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                part = batch.slice(at, 400)
                words = [text.lower().split() for text in raw_texts_of(part.column(1))]
                scored(part.column(0).to_pylist(), part.column(2).to_pylist(), words)
                size += sum(map(len, words))
                if size >= block_words:
                    yield from cut()
                    size = 0
        if rows:
            yield from cut()

    longs = pa.list_(pa.int64())
    types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), longs, longs]
    names = ["block", "doc_id", "n_tokens", "codes", "spelled", "first", "words", "counts"]
    schema = "block bigint, doc_id bigint, n_tokens bigint, codes binary, spelled binary, first bigint, words array<bigint>, counts array<bigint>"
    return materialize(map_batches(docs, blocks, schema), "scored_blocks")


def score_texts(
    docs: DataFrame, model_path: str, start_rows: int = 3000, block_words: int = 4_000_000, mixture: float = 0.5
) -> DataFrame:
    """Scores of all ``docs`` (doc_id, text, trains), learned from the rows where ``trains`` is true.

    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 by smoothed word
    counts alone) and score (log10 by the mixture with the attention model).
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    training = docs.filter("trains").select("doc_id", "text")
    picked = training.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(start_rows)
    start = training.join(F.broadcast(picked.distinct()), "doc_id").toPandas()
    spell = speller(model_path)
    texts = [spell.spell((text or "").encode().lower().split()) for text in start.sort_values("doc_id")["text"]]
    trainer = fit_attention(texts, count_subwords(training, model_path), spell.starts)
    train_on_all(training, trainer, model_path)
    scored = _score_blocks(docs, trainer.model, model_path, block_words)

    tables = scored.filter("words is not null")
    asked = tables.select("block", "first", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry"))
    same = Window.partitionBy("word")
    counted = asked.select("block", (F.col("first") + F.col("at")).alias("code"), F.col("entry.words").alias("word"), F.col("entry.counts").alias("n"))
    counted = counted.withColumns({"count": F.sum("n").over(same), "holder": F.min("block").over(same)})
    counted = materialize(counted.select("block", "code", "count", (F.col("holder") == F.col("block")).alias("once")), "word_counts")
    once = F.when(F.col("once"), F.col("count"))
    totals = counted.agg(F.sum(once).alias("n"), F.count(F.when(once > 0, 1)).alias("v")).first()
    train_tokens, distinct = totals["n"] or 0, totals["v"]
    whole = np.log10(train_tokens + 0.5 * (distinct + 1))

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts, held = None, np.zeros(0, np.int64), []
        for batch in batches:
            block = batch.column(0).to_numpy()
            is_count = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(block * 2 + ~is_count, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                if now != block[a]:
                    now, held = block[a], []
                part = batch.slice(a, b - a)
                if is_count[a]:  # a block's counts come first, by code
                    held.append(part.column(2).to_numpy())
                    continue
                if held:
                    counts, held = np.concatenate(held), []
                base_of = np.log10(counts + 0.5) - whole
                out = []
                for doc_id, n, codes, spelled in zip(*(part.column(i).to_pylist() for i in range(3, 7))):
                    codes = np.frombuffer(codes, "<u4")
                    known, other = counts[codes] > 0, np.frombuffer(spelled, np.float16).astype(float)
                    base = base_of[codes]
                    base_score = float(base.sum())
                    base = np.where(known, base, base + other)  # unknown words share one count by their spelling
                    high, low = np.maximum(base, other), np.minimum(base, other)
                    share = np.where(base >= other, mixture, 1 - mixture)
                    both = high + np.log10(share + (1 - share) * 10 ** (low - high))
                    out.append((doc_id, n, int(known.sum()), base_score, float(both.sum())))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=results)

    results = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    counts = counted.select("block", "code", "count")
    texts_in = scored.filter("codes is not null").select("block", "doc_id", "n_tokens", "codes", "spelled")
    dealt = counts.unionByName(texts_in, allowMissingColumns=True).repartition("block")
    dealt = dealt.sortWithinPartitions("block", F.col("code").asc_nulls_last())
    found = map_batches(dealt, mixed, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
    return found.withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
