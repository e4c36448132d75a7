"""End-to-end tests for train and predict modes."""

import re

import numpy as np
import pytest
from pixelweir.sources.streams import stream_lines
from tests import brute_force
from tests.pictures import to_json_line, make_record, make_striped_image
from tests.tables import at, read_table_rows, write_tables


@pytest.fixture(scope="module")
def striped_lines_dir(tmp_path_factory):
    """Write learnable lines mixed with synthetic malformed ones. The earlier train batch is mislabelled."""

    def make_payload(seeds: range, label_offset: int = 0) -> str:
        return to_json_line(
            *(
                make_record(make_striped_image(label, seed), (label + label_offset) % 3)
                for label in range(3)
                for seed in seeds
            ),
            None
        )

    events = [
        ("train", 5, make_payload(range(4))),
        ("train", 4.999999, make_payload(range(4), label_offset=1)),
        ("train", 60, make_payload(range(1))[:-9]),
        ("test", 100, make_payload(range(4, 6))),
        ("test", 100, make_payload(range(4, 6))),
        ("test", 200, None),
        ("test", 9000, make_payload(range(6, 7), label_offset=1)),
        ("Test", 9000, make_payload(range(1))),
    ]
    rows = [
        (line_id, 1, split, at(seconds), payload)
        for line_id, (split, seconds, payload) in enumerate(events)
    ]
    return write_tables(tmp_path_factory.mktemp("striped"), wire_lines=rows)


def get_accepted_records(input_dir: str, split: str) -> dict[tuple, tuple]:
    """Return the window start and label of each record in ``split`` that is valid in any producer mode."""
    return {
        (row["line_id"], key): (row["received_at"].timestamp() // 5 * 5, decoded[2])
        for row in read_table_rows(input_dir, "wire_lines")
        for key, decoded in brute_force.decode(row["payload"], any_mode=True).items()
        if row["split"] == split and isinstance(decoded, tuple)
    }


def test_socket_and_file_sources_have_same_schema(spark, tmp_path):
    # The socket source does not connect until a query is started.
    assert (
        stream_lines(spark, "tcp://localhost:1").dtypes
        == stream_lines(spark, str(tmp_path)).dtypes
    )
