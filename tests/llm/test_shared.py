from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from namesieve.llm.shared import discard, stored


def test_a_discarded_table_leaves_the_disk_and_no_other_does(spark, tmp_path):
    given = str(tmp_path / "given")
    spark.range(5).write.parquet(given)
    gone, stays = stored(spark.range(3), "numbers"), stored(spark.range(4), "numbers")
    folder = Path(urlparse(gone.inputFiles()[0]).path).parent
    discard(gone)
    assert not folder.exists()
    assert stays.count() == 4
    with pytest.raises(KeyError):
        discard(spark.read.parquet(given))
    assert spark.read.parquet(given).count() == 5
