"""Cheapest edits that give a conversation a proper order of speakers.

Proper is nothing at all, or an optional system turn followed by one or more pairs of a user and
an assistant turn. Turns are written as one letter each (``turn_letter``), so a conversation is a
short text. Four states say what the turns so far end with: nothing, a system, a user or an
assistant turn.

Edits are Keep (free), Rerole to user or assistant, Delete, and Insert an empty user or
assistant turn. Keeping or reroling a truncated turn costs one more; blank and repeated turns
must be deleted. A cost vector holds what the rest of a conversation costs from each state. Only
differences within a vector matter, so vectors are kept with a smallest entry of 0; there are few
of them, and each step is looked up after its first use.
"""

from __future__ import annotations

from functools import lru_cache

START, SYSTEM, USER, ASSISTANT = range(4)
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# Turn letters: speaker s, u, a or any other, for sound, truncated, repeated and blank turns.
LETTERS = "ABCDEFGHIJKLMNOP"
# The state after a further user or assistant turn, whichever fits.
_FOLLOWS = (USER, USER, ASSISTANT, USER)
_ACCEPTS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

Costs = tuple[int, int, int, int]
# At the end a lone user turn lacks an answer, and a lone system turn lacks a pair.
END_COSTS: Costs = (0, 2 * INSERT_COST, INSERT_COST, 0)


def _edits(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn from a state in alphabetical order: initial, cost and next state."""
    fault, speaker = divmod(LETTERS.index(letter), 4)
    found = [("D", DELETE_COST, state)]
    if fault < 2:
        if (state, speaker + 1) in _ACCEPTS:
            found.append(("K", fault * TRUNCATED_COST, speaker + 1))
        found.append(("R", REROLE_COST + fault * TRUNCATED_COST, _FOLLOWS[state]))
    return found


@lru_cache(maxsize=100_000)
def _costs_at(letter: str, after: Costs) -> Costs:
    """What a turn and all later ones cost from each state, given the costs after it."""
    direct = [min(cost + after[to] for _, cost, to in _edits(letter, state)) for state in range(4)]
    user, assistant = min(direct[USER], INSERT_COST + direct[ASSISTANT]), min(direct[ASSISTANT], INSERT_COST + direct[USER])
    return (min(direct[START], INSERT_COST + user), min(direct[SYSTEM], INSERT_COST + user), user, assistant)


@lru_cache(maxsize=100_000)
def costs_before(letter: str, after: Costs) -> Costs:
    """The costs before a turn, less their smallest."""
    costs = _costs_at(letter, after)
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=100_000)
def _best(letter: str, after: Costs, state: int) -> tuple[str, int, int]:
    """Edits up to and including the turn's own, their cost and the next state.

    Of equally cheap edits the alphabetically first is taken, with Insert between Delete and Keep.
    """
    costs, inserts, spent = _costs_at(letter, after), "", 0
    while True:
        cheapest = {name: (cost, to) for name, cost, to in _edits(letter, state) if cost + after[to] == costs[state]}
        if "D" not in cheapest and INSERT_COST + costs[_FOLLOWS[state]] == costs[state]:
            inserts, spent, state = inserts + "I", spent + INSERT_COST, _FOLLOWS[state]
            continue
        name = min(cheapest)
        return inserts + name, spent + cheapest[name][0], cheapest[name][1]


def costs_through(letters: str, after: Costs, former: tuple[Costs, Costs] | None = None) -> Costs:
    """The costs before a run of turns.

    ``former`` holds other costs after the run and the costs before it that they led to. Both are
    followed backwards; once they agree, the rest of the run gives the former result.
    """
    other = former[0] if former else None
    for letter in reversed(letters):
        if after == other:
            return former[1]
        after = costs_before(letter, after)
        other = costs_before(letter, other) if other else None
    return after


def trace(letters: str, after: Costs, state: int, last: bool = True) -> tuple[str, int, int]:
    """Initials of the edits of a run of turns, their cost and the state they end in.

    The run starts in ``state`` and is followed by turns that cost ``after``; ``last`` says that
    there are none and that missing turns are inserted at the end.
    """
    costs = [after]
    for letter in reversed(letters[1:]):
        costs.append(costs_before(letter, costs[-1]))
    edits, total = [], 0
    for letter, later in zip(letters, reversed(costs), strict=False):
        names, cost, state = _best(letter, later, state)
        edits.append(names)
        total += cost
    while last and END_COSTS[state]:
        edits.append("I")
        total, state = total + INSERT_COST, _FOLLOWS[state]
    return "".join(edits), total, state


def next_speaker(state: int, edit: str, speaker: str | None) -> tuple[str, int]:
    """Speaker of an edited turn and the state after it; not for deleted turns."""
    if edit == "K":
        return speaker, "sua".index(speaker[0]) + 1
    return ("assistant" if state == USER else "user"), _FOLLOWS[state]
