"""SentencePiece encoding and decoding as a path through a transducer.

The transducer spells text as pieces. Its states remember the last piece, because a
merge model (BPE) accepts a sequence exactly when every two neighbours are what the
model makes of their joined spelling. Only arcs between such neighbours are permitted. A shortest path over weighted
arcs would find the model's own encoding; as all permitted paths cost the same, a search that goes back
where no arc is permitted finds it too, without adding or comparing weights.

Words are spelled many at a time: all take their longest permitted arc at once. The few that get stuck are searched one by one.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from operator import add

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import pieces, release_memory

SPACE = "▁"
#: A text on which normalisers that change characters show themselves.
_PROBE = "ﬁ ½ é  x　 "
#: Words, and stretches of words, that a Python worker remembers.
MEMORY = 400_000
#: Words and pairs of neighbouring pieces that are told apart at once; fewer words are spelled one by one.
FEW, PAIRS = 100, 4_000_000
#: In the tree of spellings, marks the end of a piece.
_PIECE = ""


def _closed_by(numbers: list[int], largest: int) -> np.ndarray:
    """Sorted numbers and a greater one that ends them, in four bytes each if the largest possible number fits."""
    kind = np.int32 if largest < np.iinfo(np.int32).max else np.int64
    return np.array([*numbers, np.iinfo(kind).max], kind)


class ArcTable:
    """The arcs of many places in texts at once, from the pieces' spellings as a table of numbered tree nodes.

    A node's number is its place among the sorted ``keys``, each made of the parent's number and a character's, plus one.
    """

    def __init__(self, numbers: dict[str, int]):
        letters = sorted(c for c in numbers if len(c) == 1)
        self.n_letters = len(letters) + 1
        #: Number of each character that is a piece, else 0.
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[list(map(ord, letters))] = np.arange(1, self.n_letters)
        letter = {c: n for n, c in enumerate(letters, 1)}
        spelled, keys, node = [p for p in numbers if all(c in letter for c in p)], [], {"": 0}
        for size in range(1, max(map(len, spelled)) + 1):
            level = sorted((node[p[:-1]] * self.n_letters + letter[p[-1]], p) for p in {p[:size] for p in spelled if len(p) >= size})
            node.update((p, n) for n, (_, p) in enumerate(level, len(keys) + 1))
            keys += [key for key, _ in level]
        self.keys = _closed_by(keys, (len(keys) + 1) * self.n_letters)
        self.piece = np.full(len(keys) + 1, -1)
        self.piece[[node[p] for p in spelled]] = [numbers[p] for p in spelled]

    def arcs(self, letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(which start, end, piece)`` of every piece spelled from ``starts``, by start and then longest first."""
        which, at, node, found = np.arange(len(starts)), starts, np.zeros(len(starts), np.int64), []
        while len(which):
            key = (node * self.n_letters + letters[at]).astype(self.keys.dtype)
            node = np.searchsorted(self.keys, key)
            on = np.flatnonzero(self.keys[node] == key)
            which, at, node = which[on], at[on] + 1, node[on] + 1
            piece = self.piece[node]
            ends = np.flatnonzero(piece >= 0)
            found.append((which[ends], at[ends], piece[ends]))
        which, at, piece = (np.concatenate([part[k] for part in reversed(found)]) for k in range(3))
        order = np.argsort(which, kind="stable")
        return which[order], at[order], piece[order]


class PieceTransducer:
    """Pieces, merge order, normaliser and byte fallback of a SentencePiece BPE model."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.spelling = [model.id_to_piece(i) for i in range(model.vocab_size())]
        hidden = [model.is_control(i) or model.is_unknown(i) for i in range(len(self.spelling))]
        self.bytes_from = next(i for i in range(len(self.spelling)) if model.is_byte(i))
        usual = [i for i, h in enumerate(hidden) if not h and not model.is_byte(i)]
        self.numbers = {self.spelling[i]: i for i in usual}
        self.order = {self.spelling[i]: -model.get_score(i) for i in usual}
        self.tree, self.longest = self._tree(sorted(self.numbers)), max(map(len, self.numbers))
        self.written = [b"" if hidden[i] else bytes([i - self.bytes_from]) if model.is_byte(i)
                        else p.replace(SPACE, " ").encode() for i, p in enumerate(self.spelling)]
        normaliser = sentencepiece.SentencePieceNormalizer(model_file=model_file)
        self.normalise = (None if normaliser.normalize(_PROBE) == SPACE + _PROBE.replace(" ", SPACE)
                          else normaliser.normalize)
        self.pairs = {p[n:n + 2] for p in self.numbers for n in range(len(p) - 1)}
        self.table = ArcTable(self.numbers)
        #: Sorted numbers of the pairs of neighbours seen, and whether each is permitted.
        self.pairs_seen, self.pair_fits = _closed_by([], (len(self.spelling) + 1) ** 2), np.zeros(1, bool)
        self.neighbours: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.known: dict[str, bytes] = {}
        self.spelt: dict[str, bytes] = {}

    @staticmethod
    def _tree(spellings: list[str]) -> dict:
        """Sorted spellings as nested dictionaries, one character a level; ends without longer pieces are one object."""
        tree: dict = {}
        last: dict = {_PIECE: True}
        for spelling, following in zip(spellings, [*spellings[1:], ""]):
            node = tree
            for c in spelling[:-1]:
                node = node.setdefault(c, {})
            node[spelling[-1]] = {_PIECE: True} if following.startswith(spelling) else last
        return tree

    def _merged(self, text: str) -> list[str]:
        """What the model's merges make of a short spelling."""
        order, parts = self.order, list(text)
        costs = [order.get(a + b, inf) for a, b in zip(parts, parts[1:])]
        while costs and (cost := min(costs)) < inf:
            i = costs.index(cost)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = order.get(parts[i - 1] + parts[i], inf)
            if i < len(costs):
                costs[i] = order.get(parts[i] + parts[i + 1], inf)
        return parts

    def _arcs(self, text: str, start: int) -> list[int]:
        """Ends of the pieces that ``text`` spells from ``start``, shortest first, and of its first character."""
        end = start + 1
        ends, node = [end], self.tree.get(text[start])
        if node:
            for c in text[end:end + self.longest]:
                if (node := node.get(c)) is None:
                    break
                end += 1
                if _PIECE in node:
                    ends.append(end)
        return ends

    def shortest_path(self, text: str) -> list[str]:
        """Cheapest spelling of ``text`` by pieces; a character without a piece stands for itself.

        Such a character costs every path the same, so the first path to the end without an infinitely dear arc
        is a cheapest one. Only one such path leads to any place, so none that the search went back from is entered again.
        """
        path, before, start, left = [], "", 0, set()
        waiting = [self._arcs(text, 0)] if text else []
        while start < len(text):
            fits = self.neighbours[before]
            arcs = waiting[-1]
            while arcs:
                end = arcs.pop()
                piece = text[start:end]
                if (fit := fits.get(piece)) is None:
                    fit = fits[piece] = self._merged(before + piece) == ([before, piece] if before else [piece])
                if fit and end not in left:
                    path.append(piece)
                    before, start = piece, end
                    if end < len(text):
                        waiting.append(self._arcs(text, end))
                    break
            else:
                waiting.pop()
                left.add(start)
                start -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _permitted(self, before: np.ndarray, pieces_after: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one before it, or start a word after -1."""
        size = len(self.spelling)
        pair = ((before + 1) * size + pieces_after).astype(self.pairs_seen.dtype)
        place = np.searchsorted(self.pairs_seen, pair)
        if len(fresh := np.unique(pair[self.pairs_seen[place] != pair])):
            if len(self.pairs_seen) > PAIRS:
                self.pairs_seen, self.pair_fits, fresh = self.pairs_seen[-1:], self.pair_fits[-1:], np.unique(pair)
            fits = []
            for a, b in zip((fresh // size - 1).tolist(), (fresh % size).tolist()):
                parts = [self.spelling[i] for i in (a, b) if i >= 0]
                fits.append(self._merged("".join(parts)) == parts)
            at = np.searchsorted(self.pairs_seen, fresh)
            self.pairs_seen, self.pair_fits = np.insert(self.pairs_seen, at, fresh), np.insert(self.pair_fits, at, fits)
            place = np.searchsorted(self.pairs_seen, pair)
        return self.pair_fits[place]

    def _spell_together(self, words: list[str]) -> list[bytes | None]:
        """Ids of each word, or None if one of its characters needs several bytes' pieces or few other words are left.

        At every step each stretch of characters with pieces takes its longest permitted arc, or closes the place where it is
        and goes back.
        """
        codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "replace"), np.uint32)
        letters, word_ends = self.table.letter[codes], np.cumsum([len(w) + 1 for w in words]) - 1
        ends = np.flatnonzero(letters == 0)
        starts = np.r_[0, ends[:-1] + 1]
        # for every place: the piece taken from it, the piece that led to it and where that began, and whether it is closed.
        taken, before, origin = (np.full(len(letters), -1) for _ in range(3))
        closed, odd = np.zeros(len(letters), bool), [ends[codes[ends] > 127]]
        taken[ends] = self.bytes_from + codes[ends]
        taken[word_ends] = -1
        end = ends[starts < ends]
        at = starts[starts < ends]
        while len(at) > FEW:
            which, arc_ends, piece = self.table.arcs(letters, at)
            free = ~closed[arc_ends]
            which, arc_ends, piece = which[free], arc_ends[free], piece[free]
            arc = np.searchsorted(which, np.arange(len(at) + 1))
            arc, last = arc[:-1], arc[1:]
            step, left = np.full(len(at), -1), np.flatnonzero(arc < last)
            while len(left):
                fits = self._permitted(before[at[left]], piece[arc[left]])
                step[left[fits]] = arc[left[fits]]
                left = left[~fits]
                arc = arc + 1
                left = left[arc[left] < last[left]]
            on = step >= 0
            goal, step = arc_ends[step[on]], piece[step[on]]
            taken[at[on]], before[goal], origin[goal] = step, step, at[on]
            stuck = at[~on]
            taken[stuck], closed[stuck] = -1, True
            at = np.where(on, 0, origin[at])
            at[on] = goal
            odd.append(end[at < 0])
            on = (at < end) & (at >= 0)
            end, at = end[on], at[on]
        unspelled = np.zeros(len(words), bool)
        unspelled[np.searchsorted(word_ends, np.concatenate([*odd, end]))] = True
        path = np.flatnonzero(taken >= 0)
        spelled, cuts = taken[path].astype(np.int32).tobytes(), (4 * np.searchsorted(path, word_ends)).tolist()
        return [None if apart else spelled[a:b] for a, b, apart in zip([0, *cuts], cuts, unspelled.tolist())]

    def _stretches(self, text: str) -> list[str]:
        """Cut where two characters stand side by side in no piece, so that no path depends on both sides."""
        pairs = self.pairs
        cuts = [i for i, pair in enumerate(map(add, text, text[1:]), 1) if pair not in pairs]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])] if cuts else [text]

    def _spell(self, text: str) -> bytes:
        """Ids of one stretch, remembered."""
        if (found := self.spelt.get(text)) is None:
            if len(self.spelt) >= MEMORY:
                self.spelt.clear()
                if sum(map(len, self.neighbours.values())) >= 2 * MEMORY:
                    self.neighbours.clear()
            path = self.shortest_path(text)
            ids = list(map(self.numbers.get, path))
            if None in ids:
                ids = [n for i, piece in zip(ids, path)
                       for n in ([i] if i is not None else [self.bytes_from + b for b in piece.encode("utf-8", "replace")])]
            found = self.spelt[text] = array("i", ids).tobytes()
        return found

    def _words(self, text: str) -> list[str]:
        """The words of a normalised text; spaces before the one that starts a word belong to it."""
        if not text:
            return []
        if self.normalise:
            text = self.normalise(text)[1:]
        words = text.replace(SPACE, " ").split(" ")
        return [w[1:] for w in re.findall(" +[^ ]*", " " + " ".join(words))] if "" in words else words

    def _learn(self, words: set[str]) -> None:
        """Spell and remember words."""
        spaced = [SPACE + w.replace(" ", SPACE) for w in words]
        self.known.update((w, b"".join(map(self._spell, self._stretches(s))) if ids is None else ids)
                          for w, s, ids in zip(words, spaced, self._spell_together(spaced)))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of whole texts. No piece runs on past a word's end, so words are spelled once and remembered."""
        split = list(map(self._words, texts))
        if len(self.known) >= MEMORY:
            self.known.clear()
        if fresh := set().union(*split).difference(self.known):
            self._learn(fresh)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of one whole text."""
        return self.encode_all([text])[0]

    def forget(self) -> None:
        """Give back the memory of words, so that later tasks of the same worker have it."""
        self.known.clear()
        self.spelt.clear()
        self.neighbours.clear()

    def decode(self, ids) -> str:
        """Text of piece ids, without the space that encoding puts in front."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer(model_file: str) -> PieceTransducer:
    """The compiled transducer of a model file, once for each Python worker."""
    return PieceTransducer(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, piece_ids ARRAY<INT>, n_pieces, restored)`` for each whole text of ``docs(doc_id, text)``.

    ``restored`` tells whether decoding the ids gives the text back; it is false where the text
    holds the piece alphabet's own space mark or the model's normaliser changes it. Null and empty texts have no pieces;
    repeated rows are encoded alike; an empty table gives no rows; further columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine = transducer(model_file)
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
            for a, b in pieces(texts):
                found = machine.encode_all(texts[a:b])
                yield pd.DataFrame({"doc_id": ids[a:b], "piece_ids": found, "n_pieces": [len(x) for x in found],
                                    "restored": [machine.decode(x.tolist()) == t for x, t in zip(found, texts[a:b])]})
        machine.forget()
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_id {kind}, piece_ids array<int>, n_pieces bigint, restored boolean")
