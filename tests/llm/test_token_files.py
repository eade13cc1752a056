from __future__ import annotations

import numpy as np
import pytest

from namesieve.llm.token_files import document_lengths


@pytest.mark.parametrize("cuts", [[], [1], [0, 4, 4, 5, 9], [3, 7, 8, 12], list(range(1, 14))])
@pytest.mark.parametrize("tail", [[], [5, 6]])
def test_documents_are_found_across_files(spark, tmp_path, cuts, tail):
    end = 9
    stream = np.array([1, 2, end, end, 3, end, 4, 4, 4, 4, end, 7, end, *tail], "<u2")
    for i, part in enumerate(np.split(stream, cuts)):
        part.tofile(tmp_path / f"{i:03d}.bin")
    want, start = [], 0
    for at in np.flatnonzero(stream == end).tolist():
        want.append((len(want), start, at - start, True))
        start = at + 1
    want += [(len(want), start, len(tail), False)] if tail else []
    found = document_lengths(spark, str(tmp_path), end).orderBy("document").collect()
    assert [tuple(r) for r in found] == want
