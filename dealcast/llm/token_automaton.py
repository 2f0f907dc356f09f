"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with a
transition for every byte, then applies one gadget per merge ``left + right``, in order:

- every state with a transition on ``left`` gains one on the merged token, to the target of ``right``;
- transitions on ``left`` are redirected to a copy of their target with no transition on ``right``.

Every byte string then matches exactly one path from the start state, which gives its tokenization.

The transition table is compressed. Each token is assigned a column range, and a merged token takes
its range from the end of its left token's, so it inherits that token's transitions in all states at
once. A copied state stores only its excluded range and otherwise falls back to the original state.
"""

from bisect import bisect_right
from collections.abc import Sequence

START_STATE = 0
NO_TRANSITION = -1


class TokenAutomaton:
    """A BPE automaton built from token byte strings ``labels`` and (left, right, merged) ``merges``."""

    def __init__(
        self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        self.labels = list(labels)
        self.targets = [
            START_STATE if len(label) == 1 else NO_TRANSITION for label in labels
        ]
        if self.targets.count(START_STATE) != 256:
            raise ValueError("every byte must have exactly one token")
        _check_merge_order(self.labels, merges)
        # All state copies for one token share a row: (gap start columns, gaps, default state).
        self.rows: list[tuple[list[int], list[tuple[int, int]], int]] = [
            ([], [], START_STATE)
        ]
        self.columns = [0] * len(labels)
        self._apply_gadgets(merges)
        self._index_labels()

    def step(self, state: int, token: int) -> int:
        """Return the next state from ``state`` on ``token``, or ``NO_TRANSITION``."""
        column = self.columns[token]
        while state != START_STATE:
            gap_starts, gaps, default_state = self.rows[state]
            if index := bisect_right(gap_starts, column):
                gap_end, min_state = gaps[index - 1]
                if column < gap_end and min_state <= state:
                    return NO_TRANSITION
            state = default_state
        return self.targets[token]

    def path(self, word: bytes) -> list[int]:
        """Return the tokens on the unique path that matches ``word``.

        Tokens are tried longest first. Only one path leads to each position, so backtracking never
        revisits one, and the running time is linear in the word length.
        """
        labels = self.labels
        longest = self.longest
        shorter = self.shorter
        step = self.step
        tokens = []
        state = START_STATE
        position = 0
        size = len(word)
        while position < size:
            for end in range(position + 1, size + 1):
                if (match := longest.get(word[position:end])) is None:
                    break
                token = match
            while (next_state := step(state, token)) == NO_TRANSITION:
                while shorter[token] == NO_TRANSITION:
                    token = tokens.pop()
                    position -= len(labels[token])
                    state = self.targets[tokens[-1]] if tokens else START_STATE
                token = shorter[token]
            tokens.append(token)
            state = next_state
            position = position + len(labels[token])
        return tokens

    def _apply_gadgets(self, merges: Sequence[tuple[int, int, int]]) -> None:
        widths = [1] * len(self.labels)
        for left, _, merged in reversed(merges):
            widths[left] += widths[merged]
        ends, next_column = [0] * len(self.labels), 0
        for token, target in enumerate(self.targets):
            if target == START_STATE:
                self.columns[token], next_column = (
                    next_column,
                    next_column + widths[token],
                )
                ends[token] = next_column

        rows_by_token = {}
        for left, right, merged in merges:
            original_state = self.targets[left]
            if (
                original_state == NO_TRANSITION
                or self.step(original_state, right) == NO_TRANSITION
            ):
                continue
            row = gap_starts, gaps, _ = rows_by_token.setdefault(
                left, ([], [], original_state)
            )
            index = bisect_right(gap_starts, self.columns[right])
            new_state = len(self.rows)
            gap_starts.insert(index, self.columns[right])
            gaps.insert(index, (ends[right], new_state))
            self.rows.append(row)
            self.targets[merged], self.targets[left] = self.targets[right], new_state
            ends[merged] = ends[left]
            self.columns[merged] = ends[left] = ends[left] - widths[merged]

    def _index_labels(self) -> None:
        """Map each label prefix to its longest matching token, and each token to the next shorter match."""
        reachable = {
            self.labels[n]: n
            for n, target in enumerate(self.targets)
            if target != NO_TRANSITION
        }
        self.longest, self.shorter = {}, [NO_TRANSITION] * len(self.labels)
        for label, token in reachable.items():
            for end in range(1, len(label)):
                self.shorter[token] = reachable.get(label[:end], self.shorter[token])
                self.longest[label[:end]] = self.shorter[token]
            self.longest[label] = token


def _check_merge_order(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
) -> None:
    defined_tokens = {token for token, label in enumerate(labels) if len(label) == 1}
    for left, right, merged in merges:
        if (
            left not in defined_tokens
            or right not in defined_tokens
            or merged in defined_tokens
        ):
            raise ValueError(
                f"{labels[merged]!r} must be merged once, and after its parts"
            )
        defined_tokens.add(merged)
