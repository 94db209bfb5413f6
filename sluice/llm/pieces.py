"""Encode texts as pieces of a SentencePiece BPE vocabulary, and decode them.

Texts are encoded in batches. The distinct words of a batch are written one
after another and indexed by a suffix array; binary search then finds all
places where each piece of the vocabulary occurs. Every occurrence is an edge
from its first to its last character. The edges are sorted by where they end
and relaxed in that order: a prefix of a word has exactly one encoding, and an
edge extends the encoding before it if byte-pair merging would leave the two
pieces side by side. The result equals merging pair by pair.

No piece crosses from a word into a following space, so words are independent.
Runs of spaces are merged among themselves, last and from the left. Characters
without a piece become byte pieces.

Null and empty texts have no pieces. Every other text decodes to itself,
except that the vocabulary's space mark (U+2581) comes back as a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import documents

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BATCH_CHARS = 1 << 21  # characters of text encoded together
WORDS_KEPT = 300_000  # encodings kept for later batches of a task

_LONG = 16  # characters that the suffix array sorts by; longer pieces are refused
_BITS = 15  # for one character's number
_NEVER = np.iinfo(np.int64).max
_START, _OPEN = -2, -1  # before a word's first piece; no encoding known


class Pieces:
    """A vocabulary prepared for encoding; small enough to travel with a job."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        plain = {model.id_to_piece(i): i for i in size
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.shown = [model.id_to_piece(i).replace(MARK, " ").encode() if model.id_to_piece(i) in plain else b"" for i in size]
        for value, piece in enumerate(self.bytes.tolist()):
            self.shown[piece] = bytes([value])
        self.runs = {len(p): i for p, i in plain.items() if not p.strip(MARK)}
        texts = [p for p in plain if len(p) == 1 or p.strip(MARK)]
        score = {p: model.get_score(plain[p]) for p in texts}
        merged = [p for p in texts if len(p) > 1]
        if max(map(len, texts)) > _LONG or any(MARK in p[1:] for p in merged) or len({score[p] for p in merged}) < len(merged):
            raise ValueError("the vocabulary's pieces are too long, cross spaces or tie")
        self.ids = np.array([plain[p] for p in texts], np.int32)
        self.lengths = np.array([len(p) for p in texts], np.int64)
        letters = sorted({c for p in texts for c in p})
        self.letter = np.zeros(0x110000, np.int16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.codes = np.zeros((len(texts), _LONG), np.int64)
        for i, p in enumerate(texts):
            self.codes[i, :len(p)] = self.letter[[ord(c) for c in p]]
        self.breaks = "".join(c for c in "\n\t\r" if c not in letters)
        self._prepare_merges(texts, score)

    def _prepare_merges(self, texts: list[str], score: dict[str, float]) -> None:
        """When each piece and each pair is merged, and from what a piece grows at either end."""
        number = {p: i for i, p in enumerate(texts)}
        turn = {p: t for t, p in enumerate(sorted((p for p in texts if len(p) > 1), key=lambda p: -score[p]))}
        pairs = sorted((number[p[:k]] * len(texts) + number[p[k:]], turn[p]) for p in turn
                       for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pairs, self.pair_turns = (np.array(x, np.int64) for x in zip(*pairs))
        # Rows: the pieces that hold the first (or last) character, smallest first, and when each is merged.
        self.first, self.last = np.zeros((2, len(texts), _LONG), np.int64)
        self.first_turn, self.last_turn = np.full((2, len(texts), _LONG + 1), _NEVER)
        for i, p in enumerate(texts):
            parts = list(p)
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                at = min(range(len(parts) - 1), key=lambda k: turn.get(parts[k] + parts[k + 1], _NEVER))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if parts[at] not in turn:
                    raise ValueError(f"no merges lead to the piece {p!r}")
                first += [parts[0]] * (at == 0)
                last += [parts[-1]] * (at == len(parts) - 1)
            for chain, pieces, turns in ((first, self.first, self.first_turn), (last, self.last, self.last_turn)):
                pieces[i, :len(chain)] = [number[x] for x in chain]
                turns[i, :len(chain) - 1] = [turn[x] for x in chain[1:]]

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces ``a`` and ``b`` gives just these two.

        Follows both pieces as they grow where they touch. They stay apart
        unless what touches is merged before either side grows further; of two
        merges in the same turn the left one comes first.
        """
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        i, j = np.zeros((2, len(a)), np.int64)
        while len(open_):
            a_, b_, i_, j_ = a[open_], b[open_], i[open_], j[open_]
            pair = self.last[a_, i_] * len(self.ids) + self.first[b_, j_]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            across = np.where(self.pairs[at] == pair, self.pair_turns[at], _NEVER)
            left, right = self.last_turn[a_, i_], self.first_turn[b_, j_]
            joined = (across < left) & (across <= right)
            apart[open_[joined]] = False
            i[open_] += left <= right
            j[open_] += left > right
            open_ = open_[~joined & ((left < _NEVER) | (right < _NEVER))]
        return apart

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and numbers of all pieces in a text of letter numbers."""
        padded = np.concatenate([codes, np.zeros(2 * _LONG, np.int64)])
        n = len(codes) + _LONG
        four = padded[:n] << 3 * _BITS | padded[1:n + 1] << 2 * _BITS | padded[2:n + 2] << _BITS | padded[3:n + 3]
        rank = np.unique(four, return_inverse=True)[1]
        for width in (4, 8):  # ranks by 8, then 16 characters
            rank = np.unique(rank[:n] * n + np.concatenate([rank[width:], np.zeros(width, np.int64)]), return_inverse=True)[1]
        suffixes = np.argsort(rank[:len(codes)], kind="stable")
        keys = four[np.minimum(suffixes[:, None] + np.arange(0, _LONG, 4), n - 1)]

        first = keys[:, 0].copy()

        def before(filler: int) -> np.ndarray:
            """How many suffixes sort before each piece followed by ``filler``."""
            full = np.where(np.arange(_LONG) < self.lengths[:, None], self.codes, filler)
            wanted = full[:, 0::4] << 3 * _BITS | full[:, 1::4] << 2 * _BITS | full[:, 2::4] << _BITS | full[:, 3::4]
            # The first four characters narrow the search; what is left differs later.
            low, high = (np.searchsorted(first, wanted[:, 0], side) for side in ("left", "right"))
            rows = np.flatnonzero(low < high)
            while len(rows):
                middle = (low[rows] + high[rows]) // 2
                found, sought = keys[middle], wanted[rows]
                at = (found != sought).argmax(axis=1)
                each = np.arange(len(rows))
                less = found[each, at] < sought[each, at]
                low[rows[less]], high[rows[~less]] = middle[less] + 1, middle[~less]
                rows = rows[low[rows] < high[rows]]
            return low

        low, high = before(0), before((1 << _BITS) - 1)
        counts = high - low
        skip = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        return suffixes[np.arange(counts.sum()) + skip], np.repeat(np.arange(len(counts)), counts)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The pieces of each word as 32-bit numbers; words hold no space but the first character."""
        text = "\0".join(words).replace(" ", MARK) + "\0"
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.letter[points].astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes - 1
        ends = starts + sizes
        start_of = np.repeat(starts, sizes + 1)
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        unknown = np.flatnonzero((codes == 0) & inside)
        begin, piece = self._occurrences(codes)
        begin, piece = np.concatenate([begin, unknown]), np.concatenate([piece, np.full(len(unknown), len(self.ids))])
        end = begin + np.append(self.lengths, 1)[piece]
        depth = end - start_of[begin]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        begin, piece, end = begin[order], piece[order], end[order]
        best = np.full(len(codes) + 1, _OPEN)
        best[starts] = _START
        for low, high in _steps(depth[order]):
            previous, now = best[begin[low:high]], piece[low:high]
            fits = previous != _OPEN
            ask = np.flatnonzero((previous >= 0) & (previous < len(self.ids)) & (now < len(self.ids)))
            fits[ask] = self._judge(previous[ask], now[ask])
            best[end[low:high][fits]] = now[fits]
        return self._read_back(points, starts, ends, best)

    @cached_property
    def _judged(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that were judged lately, by a hash, and whether they stay apart."""
        return np.full(1 << 20, -1), np.zeros(1 << 20, bool)

    def _judge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        (pairs, apart), pair = self._judged, a * len(self.ids) + b
        slot = (pair * 0x9E3779B1 >> 12) & (len(pairs) - 1)
        new = np.unique(pair[pairs[slot] != pair])
        if len(new):
            result = self.side_by_side(new // len(self.ids), new % len(self.ids))
            answer = np.where(pairs[slot] == pair, apart[slot], result[np.minimum(np.searchsorted(new, pair), len(new) - 1)])
            pairs[slot], apart[slot] = pair, answer
            again = pairs[slot] == pair  # of pairs that share a slot one stays; write its own answer
            apart[slot[again]] = answer[again]
            return answer
        return apart[slot]

    def _read_back(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray, best: np.ndarray) -> list[bytes]:
        """Follow the best edges from each word's end to its start."""
        words, places, found = [], [], []
        open_, at, lengths = np.arange(len(starts)), ends.copy(), np.append(self.lengths, 1)
        open_ = open_[at > starts]
        while len(open_):
            piece = best[at[open_]]
            at[open_] -= lengths[piece]
            words.append(open_)
            places.append(at[open_])
            found.append(piece)
            open_ = open_[at[open_] > starts[open_]]
        if not words:
            return [b""] * len(starts)
        place, piece, word = np.concatenate(places), np.concatenate(found), np.concatenate(words)
        order = np.argsort(place)
        place, piece, word = place[order], piece[order], word[order]
        ids = np.append(self.ids, 0)[piece]
        unknown = np.flatnonzero(piece == len(self.ids))
        spelled = [self.bytes[list(chr(points[p]).encode("utf-8", "surrogatepass"))] for p in place[unknown]]
        if spelled:
            sizes = np.ones(len(ids), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            first = np.cumsum(sizes) - sizes
            ids, word = np.repeat(ids, sizes), np.repeat(word, sizes)
            for at_, s in zip(first[unknown].tolist(), spelled):
                ids[at_:at_ + len(s)] = s
        raw, cuts = ids.astype("<i4").tobytes(), (4 * np.searchsorted(word, np.arange(len(starts) + 1))).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]

    def spaces(self, n: int) -> bytes:
        """The pieces of ``n`` spaces between merged words."""
        run = [1] * n
        at = 0
        while at < len(run) - 1:
            if run[at] + run[at + 1] in self.runs:
                run[at:at + 2] = [run[at] + run[at + 1]]
                at = max(at - 1, 0)
            else:
                at += 1
        return np.array([self.runs[k] for k in run], "<i4").tobytes()

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[np.ndarray]:
        """The pieces of each text.

        ``known`` keeps the encodings of words between calls. Once it is full, only words that are still in use stay.
        """
        breaks = re.escape(self.breaks)
        single = re.compile(rf" ?[^ {breaks}]+|[ {breaks}]")
        spaced = re.compile(rf" +(?= [^ {breaks}])| ?[^ {breaks}]+|[{breaks or ' '}]| +")
        texts = [f" {text.replace(MARK, ' ')}" if text else "" for text in texts]
        split = [(spaced if "  " in text else single).findall(text) for text in texts]
        used = set().union(*split)
        if len(known) > WORDS_KEPT:
            for word in known.keys() - used:
                del known[word]
        new = [w for w in used if w not in known and w.strip(" ")]
        known.update(zip(new, self.encode_words(new) if new else []))
        known[" "] = one = self.spaces(1)
        result = []
        for text, words in zip(texts, split):
            if "  " in text:
                parts, run = [], 0
                for w in words:
                    if not w.strip(" "):
                        run += len(w)
                        continue
                    ids = known[w]
                    if run and ids[:4] == one and w[0] == " ":  # a space that no word took joins the run
                        run, ids = run + 1, ids[4:]
                    parts += [self.spaces(run), ids]
                    run = 0
                parts.append(self.spaces(run))
            else:
                parts = map(known.__getitem__, words)
            result.append(np.frombuffer(b"".join(parts), "<i4"))
        return result

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of pieces."""
        return b"".join(map(self.shown.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def _steps(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches of equal values in a sorted array."""
    cuts = np.flatnonzero(np.diff(values)) + 1
    bounds = [0, *cuts.tolist(), len(values)]
    return zip(bounds, bounds[1:])


def _portions(texts: list[str]) -> Iterator[list[str]]:
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded(text: Column, pieces: Pieces) -> Column:
    """For each text a struct of ``ids`` and ``restored``: whether they decode to the text."""
    @F.pandas_udf("ids array<int>, restored boolean")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, bytes] = {}
        for batch in batches:
            for texts in _portions([text or "" for text in batch]):
                ids = pieces.encode(texts, known)
                yield pd.DataFrame({"ids": ids, "restored": [pieces.decode(i) == text for i, text in zip(ids, texts)]})
    return of_batch(text)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, its piece ``ids``, and whether they decode to its text."""
    pieces = Pieces(model_file or model_path())
    return docs.select("doc_id", encoded(F.col("text"), pieces).alias("e")).select(
        "doc_id", "e.ids", F.size("e.ids").cast("long").alias("n_ids"), "e.restored")


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_documents(documents(spark, data_dir))
