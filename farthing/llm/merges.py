"""Byte-pair merges as a streaming transducer with bounded lookahead.

Applying a merge list to a word gives one cut into tokens. That cut has two
properties which allow working from left to right:

* every prefix of the word has a cut of its own, and the cut of a longer
  prefix is the cut of a shorter one plus a single token;
* a cut is the merge list's cut exactly if no merge would ever join across the
  border of two neighbouring tokens.

So the transducer keeps, for each prefix, only its last token. Many words begin
alike, so the cuts of their first symbols are remembered. A token still to come
starts at most ``lookahead`` symbols back (the length of the longest token
of the merge list). Tokens are final, and are emitted, once the cuts of all
prefixes in that window share them; the memory in use does not grow with the
word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from farthing.llm.memo import Memo

NEVER = float("inf")
#: First symbols of a word whose cuts are remembered, and for how many beginnings.
HEAD_SYMBOLS, KNOWN_HEADS = 5, 100_000


class MergeTransducer:
    """Cuts words into the tokens of a merge list.

    ``merges`` are pairs in order of priority and ``vocabulary`` maps tokens to
    ids. Every token of two symbols or more must come from exactly one merge.
    """

    def __init__(self, merges: Sequence[tuple[str, str]], vocabulary: Mapping[str, int]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {a + b: (a, b) for a, b in merges}
        if len(self.parts) != len(merges):
            raise ValueError("two merges make the same token")
        self.vocabulary = dict(vocabulary)
        self.text = {i: token for token, i in self.vocabulary.items()}
        self.lookahead = max(map(len, self.vocabulary), default=1)
        self.base = max(self.text, default=0) + 1
        self.border = Memo(lambda pair: self._holds(*map(self.text.get, divmod(pair, self.base))), 500_000)
        self.spines = Memo(self._spines, 50_000)
        self.heads = Memo(lambda head: self._grow(head, [None], [0], 1), KNOWN_HEADS)

    def _spines(self, token: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The symbols that stand at the token's left and right border while it is being merged.

        Each comes with the rank of the merge that absorbs it.
        """
        sides = []
        for side in (0, 1):
            at, gone, spine = token, NEVER, []
            while True:
                spine.append((at, gone))
                if at not in self.parts:
                    break
                gone = self.rank[self.parts[at]]
                at = self.parts[at][side]
            sides.append(spine)
        return sides[0], sides[1]

    def _holds(self, a: str, b: str) -> bool:
        """Whether no merge joins across the border between tokens ``a`` and ``b``.

        Of equal merges the leftmost comes first, hence the one strict comparison.
        """
        for x, x_gone in self.spines[a][1]:
            for y, y_gone in self.spines[b][0]:
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_gone and rank <= y_gone:
                    return False
        return True

    def _grow(self, word: str, last: list[int | None], starts: list[int], first: int) -> tuple[list[int | None], list[int]]:
        """Add the cuts of all prefixes of ``word`` from ``first`` symbols on.

        ``last[k]`` is the last token of the cut of the first k symbols, and ``starts[k]`` where it starts.
        """
        known, border, base = self.vocabulary.get, self.border, self.base
        for end in range(first, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = known(word[start:end])
                if token is not None and (last[start] is None or border[last[start] * base + token]):
                    break
            else:
                raise ValueError(f"the vocabulary has no token for {word[end - 1:end]!r}")
            last.append(token)
            starts.append(start)
        return last, starts

    def ids(self, word: str) -> Iterable[int]:
        """Token ids of ``word``. Of a word longer than the lookahead they come as a stream."""
        if len(word) > self.lookahead:
            return self.stream(word)
        last, starts = self.heads[word[:HEAD_SYMBOLS]]
        if len(word) > HEAD_SYMBOLS:
            last, starts = self._grow(word, last[:], starts[:], HEAD_SYMBOLS + 1)
        return self._trace(last, starts, len(word))

    def stream(self, word: str) -> Iterator[int]:
        """Token ids of ``word``, each emitted as soon as no later symbol can change it."""
        last: list[int | None] = [None]
        starts, base, size, step = [0], 0, len(word), self.lookahead
        while base + len(last) <= size:
            # an open cut reaches back to `base` at most, so the rest of the word is cut from there
            self._grow(word[base:base + len(last) - 1 + step], last, starts, len(last))
            if len(last) > 4 * step and base + len(last) <= size:
                settled = self._settled(starts)
                if settled:
                    yield from self._trace(last, starts, settled)
                    last, starts = last[settled:], [max(0, s - settled) for s in starts[settled:]]
                    base += settled
        yield from self._trace(last, starts, size - base)

    def _settled(self, starts: list[int]) -> int:
        """The last border that the cuts of all prefixes in the lookahead window have in common."""
        open_ends = set(range(len(starts) - self.lookahead, len(starts)))
        while len(open_ends) > 1:
            latest = max(open_ends)
            open_ends.remove(latest)
            open_ends.add(starts[latest])
        return open_ends.pop()

    def _trace(self, last: list[int | None], starts: list[int], end: int) -> Iterator[int]:
        found = []
        while end > 0:
            found.append(last[end])
            end = starts[end]
        return reversed(found)
