"""Jobs that read the routes of requests several times route them once."""

import pytest
from tablecairn.plans import questions


def _routes_anew(frame) -> bool:
    return any("question_requests" in path for path in frame.inputFiles())


def test_prompts_come_from_written_routes(spark, tiny):
    assert not _routes_anew(questions.generation_prompts(spark, tiny))
