"""Language identification with a bidirectional gated recurrent network over bytes.

Two recurrent layers read a text's bytes, one from either side, and label every position;
a document's probabilities are the mean over its positions.  The network is trained here, in
numpy, by backpropagation through time.  Gates and states use piecewise linear activations,
so labelling costs about a tenth of a second per MB.

Texts are read in segments of ``SEGMENT`` bytes that run side by side, so a step of the
recurrence covers thousands of segments at once and memory doesn't depend on text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT = 128
UNITS = 8
#: Labelled documents per language, and characters of each, that training takes at most.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 512
#: The label of a text without any letter, and of one in none of the learned languages.
UNKNOWN = "und"
#: Mean probability that a document's language needs to count as recognised.  Of about 2000 held-out
#: documents in learned languages, the lowest reached 0.296.
MIN_SCORE = 0.25

_PAD = 32
_SIDE_BY_SIDE = 4096


@dataclass
class Layer:
    """One direction: per gate (update, reset, candidate) an input row per byte and a square matrix."""

    inputs: list[np.ndarray]
    within: list[np.ndarray]

    @classmethod
    def new(cls, rng: np.random.Generator, units: int) -> Layer:
        table = lambda bias: (rng.normal(0, 0.1, (256, units)) + bias).astype(np.float32)
        square = lambda: (rng.normal(0, 0.4, (units, units)) / np.sqrt(units)).astype(np.float32)
        return cls([table(0.3), table(0.7), table(0.0)], [square(), square(), square()])

    def run(self, bytes_: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """States after each row of ``bytes_`` (steps, segments); ``keep`` collects what learning needs."""
        state = np.zeros((bytes_.shape[1], len(self.within[0])), np.float32)
        gates = [np.empty_like(state) for _ in range(3)]
        part = np.empty_like(state)
        for row in bytes_:
            if keep is not None:
                gates, part = [np.empty_like(state) for _ in range(3)], np.empty_like(state)
            for table, out in zip(self.inputs, gates):
                np.take(table, row, axis=0, out=out, mode="clip")
            update, reset, fresh = gates
            update += np.matmul(state, self.within[0], out=part)
            reset += np.matmul(state, self.within[1], out=part)
            np.clip(update, 0, 1, out=update)
            np.clip(reset, 0, 1, out=reset)
            np.matmul(state, self.within[2], out=part)
            fresh += reset * part
            np.clip(fresh, -1, 1, out=fresh)
            if keep is not None:
                keep.append((state, update, reset, fresh, part))
            state = state + update * (fresh - state)
            yield state

    def learn(self, bytes_: np.ndarray, kept: list, pull: np.ndarray, growth: float = np.inf) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``within``, from the gradient ``pull`` of every state.

        What a step hands back to the one before is held to ``growth`` times the largest ``pull``.
        """
        # A saturated unit passes a tenth of its gradient, so it can recover.
        slope = lambda value, low: np.where((value > low) & (value < 1), np.float32(1), np.float32(0.1))
        back, most = np.zeros_like(pull[0]), growth * np.abs(pull).max()
        at_input = [np.empty_like(pull) for _ in range(3)]
        squares = [np.zeros_like(w) for w in self.within]
        for t in range(len(bytes_) - 1, -1, -1):
            state, update, reset, fresh, part = kept[t]
            back = np.clip(back + pull[t], -most, most)
            d_fresh = back * update * slope(fresh, -1)
            d_update = back * (fresh - state) * slope(update, 0)
            d_reset = d_fresh * part * slope(reset, 0)
            d_part = d_fresh * reset
            back = back * (1 - update)
            for k, (d, through) in enumerate(((d_update, d_update), (d_reset, d_reset), (d_fresh, d_part))):
                at_input[k][t] = d
                squares[k] += state.T @ through
                back += through @ self.within[k].T
        order = np.argsort(bytes_, axis=None, kind="stable")
        values, first = np.unique(bytes_.reshape(-1)[order], return_index=True)
        tables = []
        for d in at_input:
            table = np.zeros((256, d.shape[2]), np.float32)
            table[values] = np.add.reduceat(d.reshape(-1, d.shape[2])[order], first)
            tables.append(table)
        return tables + squares


@dataclass
class Network:
    """Both directions and the labels they vote for."""

    languages: list[str]
    ahead: Layer
    behind: Layer
    votes: list[np.ndarray]

    def position_labels(self, segments: np.ndarray) -> np.ndarray:
        """Probabilities (steps, segments, languages) for every byte of ``segments`` (steps, segments)."""
        scores = np.empty((*segments.shape, len(self.languages)), np.float32)
        for t, state in enumerate(self.ahead.run(segments)):
            np.matmul(state, self.votes[0], out=scores[t])
        for t, state in enumerate(self.behind.run(segments[::-1])):
            scores[-1 - t] += state @ self.votes[1]
        scores += self.votes[2]
        return _softmax(scores)

    def document_labels(self, texts: list[bytes]) -> np.ndarray:
        """Mean position probabilities (texts, languages); 0 for empty texts."""
        sums = np.zeros((len(texts), len(self.languages)))
        pieces = np.array([-(-len(t) // SEGMENT) for t in texts], dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), pieces)
        padded = np.frombuffer(b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, pieces.tolist())), np.uint8)
        padded = padded.reshape(-1, SEGMENT)
        for at in range(0, len(padded), _SIDE_BY_SIDE):
            part = padded[at : at + _SIDE_BY_SIDE]
            segments = np.ascontiguousarray(part.T)
            labels = self.position_labels(np.where(segments == 0, np.uint8(_PAD), segments))
            if not part[:, -1].all():
                labels *= (segments != 0)[:, :, None]
            np.add.at(sums, owner[at : at + _SIDE_BY_SIDE], labels.sum(axis=0))
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """In place; the scores of a small network stay far from the limits of exp."""
    np.exp(np.clip(scores, -60, 60, out=scores), out=scores)
    total = scores[..., 0].copy()
    for k in range(1, scores.shape[-1]):
        total += scores[..., k]
    scores /= total[..., None]
    return scores


def train(texts: list[bytes], labels: list[str], passes: int = 12, group: int = 256, seed: int = 3, growth: float = np.inf) -> Network:
    """Fit a network to labelled texts: every position of a text should name its language.

    Languages weigh the same, however many texts each has.  ``growth`` limits gradients as in ``Layer.learn``.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows, targets = [], []
    for text, label in zip(texts, labels):
        for at in range(0, max(len(text) - SEGMENT // 2, 1), SEGMENT):
            rows.append(text[at : at + SEGMENT].ljust(SEGMENT, bytes([_PAD])))
            targets.append(languages.index(label))
    data, targets = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, SEGMENT), np.array(targets)
    weight = (len(targets) / len(languages) / np.bincount(targets))[targets].astype(np.float32)
    ahead, behind = Layer.new(rng, UNITS), Layer.new(rng, UNITS)
    votes = [rng.normal(0, 0.3, (UNITS, len(languages))).astype(np.float32) for _ in range(2)] + [np.zeros(len(languages), np.float32)]
    net = Network(languages, ahead, behind, votes)
    weights = [*ahead.inputs, *ahead.within, *behind.inputs, *behind.within, *votes]
    slow, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step, steps = 0, passes * -(-len(data) // group)
    for _ in range(passes):
        order = rng.permutation(len(data))
        for at in range(0, len(order), group):
            chosen = order[at : at + group]
            segments = np.ascontiguousarray(data[chosen].T)
            kept: tuple[list, list] = ([], [])
            forth = np.stack(list(ahead.run(segments, kept[0])))
            back = np.stack(list(behind.run(segments[::-1], kept[1])))[::-1]
            pull = _softmax(forth @ votes[0] + back @ votes[1] + votes[2])
            pull[:, np.arange(len(chosen)), targets[chosen]] -= 1
            pull *= (weight[chosen] / (SEGMENT * len(chosen)))[None, :, None]
            flat = pull.reshape(-1, len(languages))
            gradients = [
                *ahead.learn(segments, kept[0], pull @ votes[0].T, growth),
                *behind.learn(segments[::-1], kept[1], (pull @ votes[1].T)[::-1], growth),
                forth.reshape(-1, UNITS).T @ flat, back.reshape(-1, UNITS).T @ flat, flat.sum(axis=0),
            ]
            step += 1
            rate = 0.01 * min(1, step / 20) * (1 - step / (steps + 1))
            for w, g, m, v in zip(weights, gradients, slow, square):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def unlike(texts: list[str], seed: int = 5) -> list[str]:
    """Made-up texts in none of the languages of ``texts``, one for each.

    The first of three swaps the text's letters for others of the Latin script and the second for
    letters from a drawn stretch of Unicode, so words keep their shape but not their spelling.
    The third is noise with some letters.
    """
    rng = np.random.default_rng(seed)
    out = []
    for i, text in enumerate(texts):
        if i % 3 == 2:
            size, top, letters = max(len(text), 8), rng.choice([0x7F, 0x100, 0x3000]), rng.random() / 2
            signs = np.where(rng.random(size) < letters, rng.integers(ord("a"), ord("z") + 1, size), rng.integers(33, top, size))
            signs[rng.random(size) < 0.15] = ord(" ")
            out.append("".join(map(chr, signs.tolist())))
            continue
        text = text.lower()
        old = sorted({sign for sign in text if sign.isalpha()})
        if i % 3 == 0:
            new = rng.permutation([*range(ord("a"), ord("z") + 1), *rng.integers(0xDF, 0x180, 6)])
        else:
            # Half of the stretches lie where most alphabets do.
            start = rng.integers(0x370, 0x1000) if rng.random() < 0.5 else rng.integers(0x180, 0xD000)
            new = start + rng.integers(0, rng.choice([40, 2000], p=[2 / 3, 1 / 3]), max(len(old), 1))
        out.append(text.translate({ord(sign): int(new[k % len(new)]) for k, sign in enumerate(old)}))
    return out


def train_on(labelled: DataFrame, seed: int = 3, reject: bool = False) -> Network | None:
    """Fit a network to rows of ``(doc_id, text, lang)``; None if there are no labels.

    With ``reject`` it also learns to name texts in none of these languages ``UNKNOWN``, from
    made-up ones: a network that only knows its languages finds one of them in any text.

    Takes about ``SAMPLE_DOCUMENTS`` documents per language, drawn by a hash of their ids, and
    ``SAMPLE_CHARS`` characters from a drawn place in each.  That bounds what reaches the driver.
    """
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_DOCUMENTS / n))])
    draw = lambda k: F.shiftrightunsigned(F.xxhash64(F.lit(seed + k), "doc_id"), 11) * F.lit(2.0**-53)
    start = F.floor(draw(1) * F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))) + 1
    drawn = (
        labelled.filter(draw(0) < share[F.col("lang")])
        .select("doc_id", "lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
        .orderBy("doc_id", "lang", "text").limit(2 * SAMPLE_DOCUMENTS * len(counts)).collect()
    )
    texts, langs = [r["text"] for r in drawn], [r["lang"] for r in drawn]
    if not reject:
        return train([t.encode() for t in texts], langs, seed=seed)
    others = unlike(texts[::2])
    # Noise makes gradients grow without bound over a segment's steps, so they are limited.
    return train([t.encode() for t in texts + others], langs + [UNKNOWN] * len(others), seed=seed, growth=0.5)


def label_languages(docs: DataFrame, network: Network | None) -> DataFrame:
    """``document`` (every column of the input), ``lang_pred`` and ``score``, one row per input row.

    A NULL text or one without a letter is ``und`` with score 0, as is every text without a network.
    """
    from_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    whole = docs.select(F.struct("*").alias("document"), from_text.alias("text"))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch["text"]]
            found = network.document_labels(texts) if network else np.zeros((len(texts), 1))
            names = np.array(network.languages if network else [UNKNOWN], dtype=object)[found.argmax(axis=1)]
            score = found.max(axis=1)
            names[score == 0] = UNKNOWN
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))],
                ["document", "lang_pred", "score"],
            )

    kind = whole.schema["document"].dataType.simpleString()
    return whole.mapInArrow(label, f"document {kind}, lang_pred string, score double")


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Marks the third of all documents that no network learns from."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text) % 3 == 1


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in one of the languages that ``lang`` names, with all their columns.

    Texts without a letter go, those in other languages or of noise, and those whose best language
    scores below ``min_score``.  If no document to learn from has a ``lang``, languages can't be
    told, and every text with a letter stays.
    """
    network = train_on(docs.filter(~held_out()), reject=True)
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return label_languages(docs, network).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("document.*")
