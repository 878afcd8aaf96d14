"""Conversation history with a cap on its length, against the uncapped history."""

import pytest

from tablecairn.plans import sessions


@pytest.mark.parametrize("max_turns", [1, 2, 5])
def test_capped_history_is_the_tail_of_the_full_history(spark, odd, max_turns):
    full = {(r.session_id, r.seq): (r.role, [tuple(m) for m in r.history])
            for r in sessions.session_history(spark, odd).collect()}
    capped = {(r.session_id, r.seq): (r.role, r.n_history, [tuple(m) for m in r.history])
              for r in sessions.session_history(spark, odd, max_turns=max_turns).collect()}
    assert capped.keys() == full.keys()
    assert any(len(h) > max_turns for _, h in full.values())
    for key, (role, history) in full.items():
        tail = history[-max_turns:]
        assert capped[key] == (role, len(tail), tail)
