"""Toxicity scores from a bidirectional gated recurrent network.

Every word enters the network twice: as itself and as the groups of letters it
is made of, so that unseen forms of a known stem are recognised.  Two gated
recurrent layers read a window of words from both ends, attention weighs their
states, and a logistic unit scores the window.  A text is scored by all its
overlapping windows; its score follows the highest of them, calibrated for how
many windows the text has.

The network is trained in numpy on the driver from a bounded sample of labelled
texts.  Labels hold for whole texts, so training first takes the windows of a
toxic text that hold telling words and then those that the network itself finds
toxic.  A word or a group of letters is telling if toxic texts hold it more often
than chance explains; the network's inputs start from that.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorgrid.llm.text_batches import text_slices
from factorgrid.session import materialize

WORDS = regex.compile(r"\w+")
WINDOW, STRIDE = 32, 16
BUCKETS = 1 << 15
WORD_DIM, HIDDEN = 12, 8
LETTER_GROUPS = (3, 4, 5)
#: Standard deviations by which the share of toxic texts that hold a word may differ by chance.
CHANCE = 3.5
#: Texts that must hold a word before it gets a vector of its own; rarer ones are read by their letters alone.
KNOWN_FROM = 5
#: Distinct words whose inputs are kept between batches.
REMEMBERED = 400_000
#: Windows that run through the network together.
TOGETHER = 8192


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its bucket, and the buckets of its letter groups with the word each belongs to."""
    bounded = [f"<{w}>" for w in words]
    letters = np.frombuffer("".join(bounded).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in bounded], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.cumsum(lengths)[owner] - np.arange(len(letters))
    mixed = lambda h: ((h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
    groups, owners = [], []
    hashed = np.zeros(len(letters), np.uint64)
    for k in range(max(LETTER_GROUPS)):
        fits = left > k
        shifted = np.zeros_like(letters)
        shifted[:max(len(letters) - k, 0)] = letters[k:]
        hashed = hashed * np.uint64(0x100000001B3) + shifted + np.uint64(1)
        if k + 1 in LETTER_GROUPS:
            groups.append(mixed(hashed[fits]))
            owners.append(owner[fits])
    whole = np.add.reduceat(letters * (left.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)),
                            np.cumsum(lengths) - lengths) if len(words) else np.zeros(0, np.uint64)
    group, owner = np.concatenate(groups).astype(np.int32), np.concatenate(owners).astype(np.int32)
    order = np.argsort(owner, kind="stable")
    return mixed(whole).astype(np.int32), group[order], owner[order]


def window_starts(words: int) -> range:
    """Where windows begin: every ``STRIDE`` words until one reaches the end."""
    return range(0, max(words - WINDOW, 0) + STRIDE, STRIDE) if words > WINDOW else range(1)


class Network:
    """The network's weights, its forward pass and its training step."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {
            "word": np.zeros((BUCKETS, WORD_DIM), np.float32),
            "letters": rng.normal(0, 0.1, (BUCKETS, WORD_DIM)).astype(np.float32),
            "input": draw(2 * WORD_DIM, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
            "ahead": draw(HIDDEN, 3 * HIDDEN), "back": draw(HIDDEN, 3 * HIDDEN),
            "attention": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "base": np.zeros(1, np.float32)}
        self.squares = {k: np.full_like(v, 1e-4) for k, v in self.weights.items()}
        self.calibration = np.array([1.0, 0.0, 0.0])

    def vectors(self, whole: np.ndarray, groups: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The input of each word, and how many letter groups it has."""
        count = np.maximum(np.bincount(owners, minlength=len(whole)), 1).astype(np.float32)
        letters = np.zeros((len(whole), WORD_DIM), np.float32)
        if len(groups):
            starts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]])
            letters[owners[starts]] = np.add.reduceat(self.weights["letters"][groups], starts, axis=0)
        return np.hstack([self.weights["word"][whole], letters / np.sqrt(count)[:, None]]), count

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights["input"] + self.weights["bias"]

    def word_gates(self, whole: np.ndarray, groups: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """The gates of many words, computed part by part."""
        out = np.empty((len(whole), 6 * HIDDEN), np.float32)
        for start in range(0, len(whole), TOGETHER):
            stop = min(start + TOGETHER, len(whole))
            a, b = np.searchsorted(owners, [start, stop])
            out[start:stop] = self.gates(self.vectors(whole[start:stop], groups[a:b], owners[a:b] - start)[0])
        return out

    def read(self, gates: np.ndarray, at: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one layer over windows ``at``, which name rows of ``gates`` in reading order."""
        h = np.zeros((len(at), HIDDEN), np.float32)
        states = np.empty((at.shape[1], len(at), HIDDEN), np.float32)
        for t in range(at.shape[1]):
            x, inner = gates[at[:, t]], h @ recurrent
            both = 1 / (1 + np.exp(-(x[:, :2 * HIDDEN] + inner[:, :2 * HIDDEN])))
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + reset * inner[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, update, reset, new, inner[:, 2 * HIDDEN:]))
            h = new + update * (h - new)
            states[t] = h
        return states

    def forward(self, gates: np.ndarray, at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of every window."""
        w = self.weights
        kept = {"ahead": [], "back": []} if keep is not None else {"ahead": None, "back": None}
        ahead = self.read(gates[:, :3 * HIDDEN], at, w["ahead"], kept["ahead"])
        back = self.read(gates[:, 3 * HIDDEN:], at[:, ::-1], w["back"], kept["back"])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        heed = states @ w["attention"]
        heed = np.exp(heed - heed.max(0))
        heed /= heed.sum(0)
        pooled = np.einsum("tn,tnh->nh", heed, states)
        if keep is not None:
            keep |= kept | {"states": states, "heed": heed, "pooled": pooled}
        return pooled @ w["out"] + w["base"]

    def backward_layer(self, kept: list, d_states: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of a layer's gates (time, window, gate) and of its recurrent weights."""
        d_gates = np.empty((len(kept), d_states.shape[1], 3 * HIDDEN), np.float32)
        d_recurrent, d_h = np.zeros_like(recurrent), np.zeros(d_states.shape[1:], np.float32)
        for t in range(len(kept) - 1, -1, -1):
            h, update, reset, new, inner = kept[t]
            d_h = d_h + d_states[t]
            d_new = d_h * (1 - update) * (1 - new * new)
            d_update = d_h * (h - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            d_gates[t] = np.hstack([d_update, d_reset, d_new])
            d_inner = np.hstack([d_update, d_reset, d_new * reset])
            d_recurrent += h.T @ d_inner
            d_h = d_h * update + d_inner @ recurrent.T
        return d_gates, d_recurrent

    def step(self, words: tuple[np.ndarray, np.ndarray, np.ndarray], known: np.ndarray, at: np.ndarray, labels: np.ndarray,
             rate: float) -> None:
        """One gradient step; ``at`` names the words of each window, ``known`` tells which have vectors of their own."""
        w, keep = self.weights, {}
        whole, groups, owners = words
        vectors, count = self.vectors(whole, groups, owners)
        logits = self.forward(self.gates(vectors), at, keep)
        d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        states, heed, pooled = keep["states"], keep["heed"], keep["pooled"]
        d_pooled = d_logit[:, None] * w["out"]
        d_heed = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = heed * (d_heed - (heed * d_heed).sum(0))
        d_states = heed[:, :, None] * d_pooled + d_score[:, :, None] * w["attention"]
        ahead, d_ahead = self.backward_layer(keep["ahead"], d_states[:, :, :HIDDEN], w["ahead"])
        back, d_back = self.backward_layer(keep["back"], d_states[::-1, :, HIDDEN:], w["back"])
        by_token = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * HIDDEN)
        token = at.T.ravel()
        d_gates = np.stack([np.bincount(token, c, len(whole)) for c in by_token.T], axis=1).astype(np.float32)
        d_vectors = d_gates @ w["input"].T
        d_letters = (d_vectors[:, WORD_DIM:] / np.sqrt(count)[:, None])[owners]
        self.learn("out", pooled.T @ d_logit, rate)
        self.learn("base", d_logit.sum(keepdims=True), rate)
        self.learn("attention", np.einsum("tn,tnh->h", d_score, states), rate)
        self.learn("ahead", d_ahead, rate)
        self.learn("back", d_back, rate)
        self.learn("input", vectors.T @ d_gates, rate)
        self.learn("bias", d_gates.sum(0), rate)
        self.learn_rows("word", whole[known], d_vectors[known, :WORD_DIM], rate)
        self.learn_rows("letters", groups, d_letters, rate)

    def learn(self, name: str, gradient: np.ndarray, rate: float) -> None:
        self.squares[name] += gradient * gradient
        self.weights[name] -= rate * gradient / np.sqrt(self.squares[name])

    def learn_rows(self, name: str, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        used, which = np.unique(rows, return_inverse=True)
        total = np.stack([np.bincount(which, c, len(used)) for c in gradient.T], axis=1).astype(np.float32)
        self.squares[name][used] += total * total
        self.weights[name][used] -= rate * total / np.sqrt(self.squares[name][used])


class Scorer:
    """Scores texts, keeping the gates of words it has seen."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known = {"": 0}
        self.gates = self.network.word_gates(*letter_groups([""]))

    def learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.forget()
        new = list(words.difference(self.known))
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.gates = np.concatenate([self.gates, self.network.word_gates(*letter_groups(new))])

    def logits(self, texts: list[str]) -> list[np.ndarray]:
        """The logits of every text's windows; none for a text without words."""
        split = [WORDS.findall(t.lower()) for t in texts]
        self.learn({w for ws in split for w in ws})
        windows, owners = [], []
        for i, ws in enumerate(split):
            if ws:
                windows.append(windows_of(np.fromiter(map(self.known.__getitem__, ws), np.int64, len(ws))))
                owners.append(len(windows[-1]))
            else:
                owners.append(0)
        if not windows:
            return [np.zeros(0)] * len(texts)
        at = np.concatenate(windows)
        out = np.concatenate([self.network.forward(self.gates, at[i:i + TOGETHER]) for i in range(0, len(at), TOGETHER)])
        return np.split(out, np.cumsum(owners)[:-1])

    def scores(self, texts: list[str]) -> list[float]:
        """A score from 0 to 1 per text; 0 without words."""
        a, b, c = self.network.calibration
        return [float(sigmoid(a * w.max() + b * np.log(len(w)) + c)) if len(w) else 0.0 for w in self.logits(texts)]


def windows_of(ids: np.ndarray) -> np.ndarray:
    """All overlapping windows of a text's word ids, the last filled up with 0."""
    starts = np.array(window_starts(len(ids)))
    padded = np.zeros(starts[-1] + WINDOW, np.int64)
    padded[:len(ids)] = ids[:len(padded)]
    return padded[starts[:, None] + np.arange(WINDOW)]


def fit_calibration(highest: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression of the label on the highest logit and the log of the number of windows, and its loss.

    Newton steps, halved until the penalised loss falls.
    """
    x = np.stack([highest, np.log(windows), np.ones(len(highest))], axis=1)
    start, penalty = np.array([1.0, 0.0, 0.0]), np.array([0.5, 0.5, 0.01])
    loss = lambda w: np.logaddexp(0, np.where(labels == 1, -1, 1) * (x @ w)).sum() + (penalty * (w - start) ** 2).sum() / 2
    weights = start
    for _ in range(30):
        p = sigmoid(x @ weights)
        pull = x.T @ (p - labels) + penalty * (weights - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), pull)
        sizes = [s for s in 0.5 ** np.arange(12) if loss(weights - s * step) < loss(weights)]
        if not sizes:
            break
        weights = weights - sizes[0] * step
    return weights, float(loss(weights))


def telling_parts(texts: list[np.ndarray], labels: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per word or letter group how far it tells toxic texts from others, and how many texts hold it.

    The former runs from -1 to 1 and is 0 where chance may explain the difference.
    """
    held = [np.bincount(np.concatenate([np.unique(t) for t, y in zip(texts, labels) if y == label] or [[]]).astype(np.int64), minlength=parts)
            for label in (1, 0)]
    toxic, clean = max(int((labels == 1).sum()), 1), max(int((labels == 0).sum()), 1)
    share = (held[0] + held[1]) / (toxic + clean)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / toxic + 1 / clean))
    deviations = (held[0] / toxic - held[1] / clean) / spread
    return np.clip(np.sign(deviations) * np.maximum(np.abs(deviations) - CHANCE, 0) / CHANCE, -1, 1).astype(np.float32), held[0] + held[1]


def train(texts: list[str], labels: np.ndarray, epochs: int = 8, windows_per_epoch: int = 40_000, batch: int = 512,
          rate: float = 0.05, seed: int = 0) -> Network:
    """Train on labelled texts; every fifth text only calibrates the scores and tells when to stop.

    The weights of the epoch with the least loss on those texts are kept;
    training ends after two epochs without a better one.
    """
    rng, network = np.random.default_rng(seed), Network(seed)
    if not len(texts) or labels.min() == labels.max():
        network.weights["out"][:] = 0
        network.calibration = np.array([0.0, 0.0, -2.0 if not len(texts) or labels.max() == 0 else 2.0])
        return network
    split = [WORDS.findall(t.lower()) for t in texts]
    words = ["", *sorted({w for ws in split for w in ws})]
    ids = dict(zip(words, range(len(words))))
    held = np.arange(len(texts)) % 5 == 4
    numbered = [np.array([ids[w] for w in ws], np.int64) for ws in split]
    found = [(i, windows_of(ws)) for i, ws in enumerate(numbered) if len(ws)]
    at = np.concatenate([w for _, w in found])
    owner = np.repeat([i for i, _ in found], [len(w) for _, w in found])
    whole, groups, owners = letter_groups(words)
    first = np.searchsorted(owners, np.arange(len(words) + 1))

    def letters_of(used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many letter groups each word has, and where they stand."""
        sizes = first[used + 1] - first[used]
        return sizes, np.repeat(first[used] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())

    learned = [np.unique(ws) for ws, h in zip(numbered, held) if not h]
    telling, holders = telling_parts(learned, labels[~held], len(words))
    telling_letters, _ = telling_parts([groups[letters_of(ws)[1]] for ws in learned], labels[~held], BUCKETS)
    np.add.at(network.weights["word"][:, 0], whole, telling)
    network.weights["letters"][:, 0] = telling_letters
    np.maximum.at(telling, owners, telling_letters[groups])
    calm = np.flatnonzero(telling <= 0)
    logits, highest = telling[at].max(1), np.full(len(texts), -np.inf, np.float32)
    np.maximum.at(highest, owner, logits)
    count = np.bincount(owner, minlength=len(texts))
    judged = np.flatnonzero(held & (count > 0))
    if len(set(labels[judged])) < 2:
        judged = np.flatnonzero(count > 0)
    best, best_epoch = (np.inf,), 0
    windows_per_epoch = min(windows_per_epoch, 8 * len(at))
    for epoch in range(epochs):
        toxic, clean = (np.flatnonzero(~held[owner] & (labels[owner] == y)) for y in (1, 0))
        # Of toxic texts, the windows found toxic or the likeliest one; of the others, the hardest come up again.
        toxic = toxic[(logits[toxic] > 0) | (logits[toxic] == highest[owner[toxic]])]
        hardest = clean[np.argsort(-logits[clean], kind="stable")[:windows_per_epoch // 8]]
        pick = lambda a, n: rng.choice(a, n, replace=len(a) < n)
        chosen = np.concatenate([pick(toxic, windows_per_epoch // 2), pick(clean, windows_per_epoch // 2), hardest])
        rng.shuffle(chosen)
        for i in range(0, len(chosen), batch):
            part = chosen[i:i + batch]
            # Any word may fill a whole window; one that tells nothing tells no more when it repeats.
            repeated = np.repeat(rng.choice(calm, len(part) // 16)[:, None], WINDOW, axis=1)
            used, local = np.unique(np.concatenate([at[part], repeated]), return_inverse=True)
            sizes, spots = letters_of(used)
            network.step((whole[used], groups[spots], np.repeat(np.arange(len(used)), sizes)), holders[used] >= KNOWN_FROM,
                         local.reshape(-1, WINDOW), np.r_[labels[owner[part]], np.zeros(len(repeated), np.int64)], rate * (1 - epoch / epochs / 1.25))
        gates = network.word_gates(whole, groups, owners)
        logits = np.concatenate([network.forward(gates, at[i:i + TOGETHER]) for i in range(0, len(at), TOGETHER)])
        highest = np.full(len(texts), -np.inf, np.float32)
        np.maximum.at(highest, owner, logits)
        calibration, loss = fit_calibration(highest[judged], count[judged], labels[judged])
        if loss < best[0]:
            best, best_epoch = (loss, {k: v.copy() for k, v in network.weights.items()}, calibration), epoch
        elif epoch > best_epoch + 1:
            break
    network.weights, network.calibration = best[1:]
    return network


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, most_bytes: int, key: str,
                    text: str) -> tuple[list[str], np.ndarray]:
    """At most ``most`` labelled texts, half of them toxic where there are enough, chosen by hash.

    Texts that would bring the sample over ``most_bytes`` are left out.  Of
    rows that repeat a key, one text is taken.
    """
    spark = docs.sparkSession
    chosen = []
    for value in (1, 0):
        rows = labels.filter(F.col(label) == value).select(key).distinct().orderBy(F.xxhash64(key), key).limit(most // 2)
        chosen += [(r[0], value) for r in rows.collect()]
    # Bounded by ``most`` rows.
    marked = spark.createDataFrame(chosen, f"sample_key {dict(labels.dtypes)[key]}, sample_label int")
    held = docs.join(F.broadcast(marked), docs[key] == marked["sample_key"]).filter(F.col(text).isNotNull()) \
        .groupBy("sample_key", "sample_label").agg(F.min(text).alias("sample_text"))
    held = materialize(held.withColumn("size", F.octet_length("sample_text")), "labelled-texts")
    place = lambda row: (zlib.crc32(str(row["sample_key"]).encode()), row["sample_label"])
    fitting, total = [], 0
    for row in sorted(held.select("sample_key", "sample_label", "size").collect(), key=place):
        if total + row["size"] <= most_bytes:
            fitting.append(row["sample_key"])
            total += row["size"]
    rows = sorted(held.filter(F.col("sample_key").isin(fitting)).collect(), key=place)
    return [r["sample_text"] for r in rows], np.array([r["sample_label"] for r in rows], np.int64)


def score_texts(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 3000, most_bytes: int = 64 << 20,
                key: str = "doc_id", text: str = "text", threshold: float = 0.7) -> DataFrame:
    """One row per document: ``key``, score, predicted.

    ``labels`` holds ``key`` and ``label`` (0 or 1) of the rows that may be
    learned from; at most ``most`` of them with ``most_bytes`` of text are used,
    all documents are scored.
    Null and empty texts score 0, and so does every text when no label marks a
    toxic one (near 0).  Repeated rows get equal scores; an empty table gives
    an empty result.
    """
    network = train(*labelled_sample(docs, labels, label, most, most_bytes, key, text))
    shared = docs.sparkSession.sparkContext.broadcast((network.weights, network.calibration))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network.__new__(Network)
        own.weights, own.calibration = shared.value
        scorer = Scorer(own)
        for part in text_slices(batches, "text"):
            found = np.array(scorer.scores(part["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                                             ["id", "score", "predicted"])

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, score double, predicted int").withColumnRenamed("id", key)
