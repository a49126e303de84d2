"""Language identification with unigram models over the pieces of a public vocabulary.

Each language has a probability for every vocabulary piece. A word can be cut
into pieces in many ways, and its probability is the sum over all of them,
which a forward pass over its bytes gives without listing any. A text's
language is the one that makes its words likeliest.

Piece probabilities are fitted by expectation-maximisation on about
``SAMPLE_BYTES`` of words from each language. Every word of every labelled text
has the same chance to be among them as others of its language, so rare languages
are learned as well as common ones, and one very long text can't fill the sample.
Scoring covers every word of every text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.byte_bpe import load, tokenizer_path
from seismolake.llm.ragged import NO_LETTER, SubstringHashes, fold_case, map_pieces, mix, owners, word_spans

SAMPLE_BYTES = 500_000
ROUNDS = 3
#: Pieces up to this size are looked up as whole numbers, longer ones by a hash.
SHORT_BYTES = 8
#: Longer runs of letters are scored in parts of this size, so products stay within a double.
WORD_BYTES = 32
#: A task stops adding to its known words beyond this many.
KNOWN_WORDS = 200_000
UNKNOWN = "und"

_MASKS = np.array([(1 << (8 * size)) - 1 for size in range(SHORT_BYTES + 1)], np.uint64)


class Lattice(NamedTuple):
    """The vocabulary pieces within some words."""

    #: For each size up to ``SHORT_BYTES``, the piece that begins at each byte; the vocabulary's size where there is none.
    short: list[np.ndarray]
    #: Start, size and number of each longer piece. There are few.
    start: np.ndarray
    size: np.ndarray
    piece: np.ndarray


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte on as one number."""
    return np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))


def _slot(eights: np.ndarray) -> np.ndarray:
    return (eights * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)


class PieceModel:
    """Probabilities by piece and language, with the forward pass over words."""

    def __init__(self, path: str):
        # No word part is longer than WORD_BYTES, so no longer piece can be in one.
        pieces = sorted({piece for piece in (s.strip().lower() for s in load(path).strings) if 0 < len(piece) <= WORD_BYTES} | {bytes([b]) for b in range(256)})
        self.codes, self.places, self.size = [], [], len(pieces)
        for size in range(1, SHORT_BYTES + 1):
            own = sorted((int.from_bytes(piece, "little"), at) for at, piece in enumerate(pieces) if len(piece) == size)
            self.codes.append(np.array([code for code, _ in own], np.uint64))
            self.places.append(np.array([at for _, at in own], np.int64))
        self.long, heads = {}, []
        for size in sorted({len(piece) for piece in pieces if len(piece) > SHORT_BYTES}):
            own = np.array([at for at, piece in enumerate(pieces) if len(piece) == size])
            data = np.frombuffer(b"".join(pieces[at] for at in own), np.uint8)
            starts = np.arange(len(own)) * size
            codes = SubstringHashes(data).of(starts, starts + size)
            order = np.argsort(codes)
            self.long[size] = codes[order], own[order]
            heads.append(_eights(data)[starts])
        #: The first bytes of all longer pieces, with a table that rules out most others at once.
        self.heads, self.slots = np.unique(np.concatenate([np.zeros(0, np.uint64), *heads])), np.zeros(1 << 16, bool)
        self.slots[_slot(self.heads)] = True

    def lattice(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
        """All pieces that lie within the words."""
        eights, hashes = _eights(data), SubstringHashes(data)
        room = np.zeros(len(data) + 1, np.int64)
        sizes = ends - starts
        inside = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
        room[inside] = np.repeat(ends, sizes) - inside
        short, long = [], [(np.zeros(0, np.int64),) * 3]
        for size, codes, places in zip(range(1, SHORT_BYTES + 1), self.codes, self.places, strict=True):
            piece = np.full(len(data) + 1, self.size)
            at = np.flatnonzero(room >= size)
            wanted = eights[at] & _MASKS[size]
            place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            piece[at] = np.where(codes[place] == wanted, places[place], self.size)
            short.append(piece)
        near = np.flatnonzero(room > SHORT_BYTES)
        near = near[self.slots[_slot(eights[near])]]
        near = near[np.isin(eights[near], self.heads)]
        for size, (codes, places) in self.long.items():
            at = near[room[near] >= size]
            wanted = hashes.of(at, at + size)
            place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            same = codes[place] == wanted
            long.append((at[same], np.full(same.sum(), size), places[place[same]]))
        return Lattice(short, *(np.concatenate(part) for part in zip(*long, strict=True)))

    @staticmethod
    def forward(weights: np.ndarray, lattice: Lattice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Summed probability of every word's beginning up to each byte, by language; words in order of their start."""
        sizes, order = ends - starts, np.argsort(starts - ends, kind="stable")
        sums = np.zeros((len(lattice.short[0]) + len(starts), weights.shape[1]))
        # Each word has one place more than it has bytes, for the empty beginning.
        base = starts + np.arange(len(starts))
        sums[base] = 1
        word = np.searchsorted(starts, lattice.start, "right") - 1
        step_of = lattice.start + lattice.size - starts[word]
        by_step = np.argsort(step_of, kind="stable")
        edges = np.searchsorted(step_of[by_step], np.arange(WORD_BYTES + 2))
        for step in range(1, int(sizes.max(initial=0)) + 1):
            live = order[: np.searchsorted(-sizes[order], -step, "right")]
            total = np.zeros((len(live), weights.shape[1]))
            for size in range(1, min(step, SHORT_BYTES) + 1):
                piece = lattice.short[size - 1][starts[live] + step - size]
                total += sums[base[live] + step - size] * weights[piece]
            sums[base[live] + step] = total
            long = by_step[edges[step] : edges[step + 1]]
            to = base[word[long]] + step
            np.add.at(sums, to, sums[to - lattice.size[long]] * weights[lattice.piece[long]])
        return sums

    def word_logs(self, weights: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of every word, by language."""
        sums = self.forward(weights, self.lattice(data, starts, ends), starts, ends)
        return np.log(sums[ends + np.arange(len(starts))])

    def fit(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Piece probabilities from words and how often each language has them."""
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        starts = np.append(0, ends[:-1])
        data = np.frombuffer(b"".join(words), np.uint8)
        lattice = self.lattice(data, starts, ends)
        languages = counts.shape[1]
        weights = np.full((self.size + 1, languages), 1 / self.size)
        weights[-1] = 0
        # The same words backwards: a piece that ended at a byte begins at its mirror image.
        mirrored, places = [], []
        for size, piece in enumerate(lattice.short, 1):
            back = np.full(len(piece), self.size)
            at = np.flatnonzero(piece[:-1] < self.size)
            back[len(data) - at - size] = piece[at]
            mirrored.append(back)
            places.append((at, size, piece[at]))
        places.append((lattice.start, lattice.size, lattice.piece))
        mirrored = Lattice(mirrored, len(data) - lattice.start - lattice.size, lattice.size, lattice.piece)
        back_starts, back_ends = len(data) - ends[::-1], len(data) - starts[::-1]
        owner = np.repeat(np.arange(len(words)), ends - starts)
        for _ in range(ROUNDS):
            before = self.forward(weights, lattice, starts, ends)
            after = self.forward(weights, mirrored, back_starts, back_ends)
            share = counts / np.maximum(before[ends + np.arange(len(words))], 1e-300)
            seen = np.full_like(weights, 0.01)
            for at, size, piece in places:
                own = owner[at]
                rest = after[len(data) - at - size + len(words) - 1 - own]
                expected = before[at + own] * weights[piece] * rest * share[own]
                for language in range(languages):
                    seen[:, language] += np.bincount(piece, expected[:, language], minlength=len(seen))
            seen[-1] = 0
            weights = seen / seen.sum(axis=0)
        return weights


class KnownWords:
    """Log probabilities of the words that a task met first, the common ones among them."""

    def __init__(self, languages: int):
        self.codes, self.values = np.zeros(0, np.uint64), np.zeros((0, languages))

    def logs(self, codes: np.ndarray, score: Callable[[np.ndarray], np.ndarray], places: np.ndarray) -> np.ndarray:
        """Values for sorted ``codes``; ``score`` gives those of unknown ones, asked for in order of ``places``."""
        found = np.zeros((len(codes), self.values.shape[1]))
        at = np.searchsorted(self.codes, codes)
        old = np.flatnonzero(at < len(self.codes))
        old = old[self.codes[at[old]] == codes[old]]
        found[old] = self.values[at[old]]
        new = np.setdiff1d(np.arange(len(codes)), old, assume_unique=True)
        new = new[np.argsort(places[new])]
        found[new] = score(new)
        if len(self.codes) < KNOWN_WORDS:
            merged = np.append(self.codes, codes[new])
            order = np.argsort(merged)
            self.codes, self.values = merged[order], np.append(self.values, found[new], axis=0)[order]
        return found


def _spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter runs of a piece, in parts of at most ``WORD_BYTES``, and the text of each."""
    starts, ends, before = word_spans(data, bounds, NO_LETTER)
    parts = -(-(ends - starts) // WORD_BYTES)
    number = np.arange(parts.sum()) - np.repeat(np.append(0, np.cumsum(parts)[:-1]), parts)
    first = np.repeat(starts, parts) + number * WORD_BYTES
    return first, np.minimum(first + WORD_BYTES, np.repeat(ends, parts)), np.repeat(owners(before), parts)


def _sampled_words(labelled: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``: about ``SAMPLE_BYTES`` of words from each language, in the parts that scoring uses."""
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size")).collect()  # one row for each language
    shares = {row["lang"]: min(1.0, SAMPLE_BYTES / max(row["size"], 1)) for row in sizes}

    def work(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        data = fold_case(data)
        starts, ends, owner = _spans(data, bounds)
        names = rows.column(0).to_pylist()
        texts = SubstringHashes(data).of(bounds[:-1], bounds[1:])
        chance = mix(texts[owner] + (starts - bounds[owner]).astype(np.uint64), 41) / 2.0**64
        kept = np.flatnonzero(chance < np.array([shares[name] for name in names])[owner])
        return pa.RecordBatch.from_arrays(
            [pa.array([names[at] for at in owner[kept]], pa.string()), pa.array([data[start:end].tobytes() for start, end in zip(starts[kept], ends[kept], strict=True)], pa.binary())],
            names=["lang", "word"],
        )

    return map_pieces(labelled.select("lang", "text"), "text", work, "lang string, word binary").groupBy("lang", "word").agg(F.count("*").alias("n"))


def _fitted(labelled: DataFrame, path: str) -> tuple[list[str], np.ndarray | None]:
    rows = _sampled_words(labelled).toArrow()
    if not rows.num_rows:
        return [], None
    languages, words = sorted(set(rows["lang"].to_pylist())), rows["word"].combine_chunks().dictionary_encode()
    counts = np.zeros((len(words.dictionary), len(languages)))
    counts[words.indices.to_numpy(), np.searchsorted(languages, rows["lang"].to_pylist())] = rows["n"].to_numpy()
    return languages, PieceModel(path).fit(words.dictionary.to_pylist(), counts / counts.sum(axis=0) * counts.sum())


def identify_language(df: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """The likeliest language of every text, and how sure that is.

    ``labelled`` has ``text`` and ``lang``; rows with a null in either are not
    used. Returns ``key``, ``lang_pred`` and ``score`` (0 to 1), one row for
    each input row. Texts that are null or have no letter get ``und`` and 0, as
    do all texts where nothing is labelled.
    """
    path = tokenizer_path(path)
    languages, weights = _fitted(labelled.select("text", "lang").dropna(), path)
    names = np.array([*languages, UNKNOWN], object)
    models: list[PieceModel] = []
    known = KnownWords(len(languages))

    def work(rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        texts = len(bounds) - 1
        best, score = np.full(texts, len(languages)), np.zeros(texts)
        if weights is not None and len(data):
            if not models:
                models.append(PieceModel(path))
            data = fold_case(data)
            starts, ends, owner = _spans(data, bounds)
            codes, one, own = np.unique(SubstringHashes(data).of(starts, ends), return_index=True, return_inverse=True)
            logs = known.logs(codes, lambda new: models[0].word_logs(weights, data, starts[one[new]], ends[one[new]]), one)[own]
            totals = np.stack([np.bincount(owner, logs[:, at], minlength=texts) for at in range(len(languages))], axis=1)
            chances = np.exp(totals - totals.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
            worded = rows.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.where(worded, chances.argmax(axis=1), best), np.where(worded, chances.max(axis=1), 0.0)
        return pa.RecordBatch.from_arrays([rows.column(0), pa.array(names[best], pa.string()), pa.array(score)], names=[key, "lang_pred", "score"])

    texts = df.select(key, text, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return map_pieces(texts, text, work, f"`{key}` {df.schema[key].dataType.simpleString()}, lang_pred string, score double")
