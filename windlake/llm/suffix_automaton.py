"""A word-level suffix automaton over multiple texts that tracks each substring's first owner.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985), and for
matching statistics Chang and Lawler, "Sublinear Approximate String Matching" (1994).
"""

from collections.abc import Iterable, Sequence

_ROOT = 0
_NONE = -1
# Words are never empty, so this separator prevents matches from spanning two texts.
_SEPARATOR = b""


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the given (owner, words) texts.

    Texts are inserted in ascending owner order. All substrings of a state share the same first end
    position, so the owner at that position is the smallest owner whose text contains them.
    """

    def __init__(self, texts: Iterable[tuple[int, Sequence[bytes]]]):
        self.edges: list[dict[bytes, int]] = [{}]
        self.links = [_NONE]
        self.lengths = [0]
        self.owners = [0]
        last_state = _ROOT
        for owner, words in sorted(texts, key=lambda text: text[0]):
            for word in (*words, _SEPARATOR):
                last_state = self._extend(last_state, word, owner)

    def spans(
        self, words: Sequence[bytes], owner_limit: int, min_length: int
    ) -> list[list[int]]:
        """Return the [start, end) ranges covered by matches of at least `min_length` words.

        Only owners below `owner_limit` are considered. `match_length` is the matching statistic:
        the length of the longest match that ends at the current word.
        """
        edges = self.edges
        links = self.links
        lengths = self.lengths
        owners = self.owners
        spans: list[list[int]] = []
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while True:
                target = edges[state].get(word)
                if target and owners[target] < owner_limit:
                    state, match_length = target, match_length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_length = lengths[state]
            if match_length >= min_length:
                if spans and end - match_length <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - match_length, end])
        return spans

    def _extend(self, last_state: int, word: bytes, owner: int) -> int:
        edges = self.edges
        links = self.links
        lengths = self.lengths
        new_state = self._add_state({}, _ROOT, lengths[last_state] + 1, owner)
        state = last_state
        while state != _NONE and word not in edges[state]:
            edges[state][word] = new_state
            state = links[state]
        if state == _NONE:
            return new_state
        target = links[new_state] = edges[state][word]
        if lengths[target] > lengths[state] + 1:
            clone = self._add_state(
                edges[target].copy(),
                links[target],
                lengths[state] + 1,
                self.owners[target],
            )
            links[target] = links[new_state] = clone
            while state != _NONE and edges[state][word] == target:
                edges[state][word] = clone
                state = links[state]
        return new_state

    def _add_state(
        self, edges: dict[bytes, int], link: int, length: int, owner: int
    ) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        self.owners.append(owner)
        return len(self.links) - 1
