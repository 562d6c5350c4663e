"""Test flat-mapping each manifest row to the records a task reads for it."""

from collections import Counter

from tests.support import collect_multiset
from tidemark.storage.manifests import flat_map_rows


def test_flat_map_rows_preserves_labels_and_errors_per_input_row(spark):
    def read_blocks(row_id):
        yield [list(range(row_id))]
        if row_id % 7 == 0:
            raise OSError("damaged")

    expected = [
        (row_id, value, None) for row_id in range(300) for value in range(row_id)
    ]
    expected += [(row_id, None, "OSError: damaged") for row_id in range(0, 300, 7)]
    assert collect_multiset(
        flat_map_rows(spark.range(300), ["id"], read_blocks, "value long", "fault")
    ) == Counter(expected)
