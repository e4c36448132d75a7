"""Small edge-case tables. All content, including the corrupted text and bytes, is synthetic test data."""

import json
import random

import numpy as np

from tests.pictures import (
    SIMPLE_GRAY_IMAGES,
    flatten_image,
    gray_to_rgb,
    encode_jpeg,
    to_json_line,
    make_noise_image,
    encode_png,
    make_record,
    make_striped_image,
)
from tests.tables import at

_MAX_INT = 2**31 - 1


def build_tables() -> dict[str, list[tuple]]:
    return {
        "class_folders": class_folders() + class_folders()[::5],
        "image_files": [
            (path, at(0), len(content or b""), content)
            for path, content in image_files().items()
        ],
        "bitmaps": _build_bitmaps(),
        "wire_lines": _build_wire_lines(),
        "image_records": _build_image_records(),
        "job_runs": _job_run_rows(),
        "model_saves": _model_save_rows(),
        "prediction_log": _prediction_log_rows(),
    }


def class_folders() -> list[tuple]:
    classes_by_split = {
        "train": ["Clear", "banded", "empty", "ringed"],
        "test": ["Clear", "banded", "empty", "ringed"],
        "valid": ["Clear", "ringed"],
        "007": [".hidden", "10", "9", "_draft", "banded ", "clear", "ｘ線", "𝛽"],
        "no files": ["Clear"],
    }
    return [
        (split, name)
        for split, class_names in classes_by_split.items()
        for name in class_names
    ]


def image_files() -> dict[str, bytes | None]:
    valid_png = encode_png(make_noise_image(1, 20, 40, 3))
    files = {
        f"{split}/{name}/{seed}.png": encode_png(make_striped_image(pattern, seed))
        for split, seeds in {"train": range(4), "test": range(4, 6)}.items()
        for pattern, name in enumerate(["Clear", "banded", "ringed"])
        for seed in seeds
    }
    return files | {
        "top.png": valid_png,
        "train/loose.png": valid_png,
        "train/Clear/copy.PNG": valid_png,
        "train/Clear/copy_png": valid_png,
        "train/Clear/wrong format.jpg": valid_png,
        "train/Clear/ringed/nested.png": valid_png,
        "train/Clear/series/nested.png": valid_png,
        "train/Clear/CLEAR/nested.png": valid_png,
        "train/Clear/long ending.jpeg": encode_jpeg(make_noise_image(2, 9, 9)),
        "train/Clear/space.png ": valid_png,
        "train/Clear/newline.png\n": valid_png,
        "train/Clear/.dotted.png": valid_png,
        "train/Clear/_underscored.Jpg": encode_jpeg(make_noise_image(3, 17, 11, 3)),
        "train/banded/cut.png": valid_png[:-5],
        "train/banded/empty.png": b"",
        "train/banded/unopened.png": None,
        "train/banded/._side.png": b"\0\5\26\7" + bytes(78),
        "valid/ringed/50% + röntgen.png": encode_png(make_noise_image(4, 1, 1)),
        "valid/ringed/flat.png": encode_png(np.full((50, 7), 77)),
        "007/.hidden/a.png": encode_png(make_noise_image(5, 3, 70, 4)),
        "007/_draft/a.png": encode_png(make_noise_image(6, 33, 31, 2)),
        "007/𝛽/a.png": encode_png(
            make_noise_image(7, 8, 8) % 5, palette=make_noise_image(8, 5, 3)
        ),
        "007/banded /a.jpg": encode_jpeg(make_noise_image(9, 40, 40)),
    }


def _build_bitmaps() -> list[tuple]:
    shapes = [
        (32, 32, 3),
        (1, 1, 1),
        (1, 40, 3),
        (90, 2, 4),
        (15, 30, 1),
        (16, 16, 4),
        (37, 22, 3),
        (70, 65, 1),
    ]
    rows = [
        (*shape, make_noise_image(seed, *shape).astype(np.uint8).tobytes())
        for seed, shape in enumerate(shapes)
    ]
    rows += [
        (32, 32, 1, image.astype(np.uint8).tobytes())
        for image in SIMPLE_GRAY_IMAGES.values()
    ]
    rows += [
        (-1, -1, -1, b""),
        (-2, -2, 1, bytes(4)),
        (0, 5, 1, b""),
        (2, 2, 2, bytes(8)),
        (2, 2, 3, bytes(11)),
        (2, 2, 3, None),
        (None, 2, 1, bytes(2)),
        (_MAX_INT, _MAX_INT, 4, bytes(4)),
    ]
    return [(bitmap_id, *row) for bitmap_id, row in enumerate(rows)]


def build_payloads() -> list[str | None]:
    valid = make_record(make_noise_image(1), 2)
    other = make_record(make_noise_image(2), 0)
    valid_json = json.dumps(valid)
    swapped = dict([*list(valid.items())[1::-1], *list(valid.items())[2:]])
    edge_values = [
        300,
        -1,
        0.25,
        65536,
        1e30,
        "x",
        "7",
        "",
        "NaN",
        "label",
        None,
        True,
        [1],
        {"label": 1},
        7.0,
        -0.0,
    ]
    edge_labels = [2.0, 1e2, _MAX_INT, _MAX_INT + 1, -1, 1.5, "2", None, True, {}, []]
    list_labels = [
        [0, 1, 0],
        [0.0, 0.0, 1.0],
        [1],
        [1, 1],
        [0, 0],
        [1, 0.5],
        [1, None],
        [1, "x"],
        ["1"],
        [True],
        [[1]],
    ]
    return [
        *(
            None,
            "",
            " ",
            "link lost",
            "null",
            "7",
            '"text"',
            "[0, 1]",
            "[]",
            "{}",
            " { } ",
            f"[{to_json_line(valid)}]",
        ),
        *(
            to_json_line(valid, other)[:end]
            for end in (1, 5000, len(valid_json) + 7, -2, -1)
        ),
        *(
            to_json_line(valid) + suffix
            for suffix in (" ", " junk", "}", "]", ", {}", to_json_line(other))
        ),
        to_json_line(valid).replace('"', "'"),
        to_json_line(valid, other).replace('}, "1"', '} "1"'),
        f'{{"0": {valid_json}, "1": tru}}',
        to_json_line(valid, other),
        to_json_line(valid, other),
        to_json_line(valid, separators=(",", ":")),
        to_json_line(valid, indent="\t"),
        to_json_line(valid).replace('"label"', '"l\\u0061bel"'),
        f'{{"0": {valid_json}, "0": null, "a": 1, "a": {valid_json}, "": {valid_json}, "qu\\"ote": {valid_json}}}',
        to_json_line(
            None, 5, "text", valid_json, [valid], {}, {"status": "warming up"}, valid
        ),
        to_json_line(
            make_record(make_noise_image(3, 32, 32), 1),
            make_record(make_noise_image(3, 32, 32), [0, 1]),
            make_record(make_noise_image(3, 32, 32) + 1, 1),
        ),
        to_json_line(
            swapped,
            {"label": 2} | valid,
            valid | {"extra": 1},
            dict(list(valid.items())[1:]),
        ),
        to_json_line(
            dict(list(valid.items())[:-1]),
            {key.upper(): value for key, value in valid.items()},
        ),
        to_json_line(*(valid | {"feature-3071": value} for value in edge_values)),
        to_json_line(
            *(valid | {"label": label} for label in edge_labels + list_labels)
        ),
        to_json_line(
            valid | {"feature-0": 256, "label": -1},
            valid | {"feature-0": "x", "label": [0, 1]},
        ),
    ]


def _build_wire_lines() -> list[tuple]:
    time_offsets = [0, 4.999999, 5, 21, -0.000001, 3600]
    return [
        (
            i,
            i % 4,
            ("train", "test", "Train")[i % 3],
            at(time_offsets[i // 3 % 6]),
            payload,
        )
        for i, payload in enumerate(build_payloads())
    ] + [(-1, 9, "train", at(50), "{}")]


def _build_image_records() -> list[tuple]:
    valid_image = flatten_image(make_noise_image(1))
    rows = [
        (split, flatten_image(make_striped_image(pattern, seed)), label)
        for split, seeds in {
            "train": range(12),
            "test": range(12, 15),
            "valid": range(15, 17),
        }.items()
        for pattern, label in enumerate([0, 3, _MAX_INT])
        for seed in seeds
    ]
    rows += [
        ("", flatten_image(gray_to_rgb(gray_image)), 1)
        for gray_image in SIMPLE_GRAY_IMAGES.values()
    ]
    rows += [
        ("test", valid_image, None),
        ("train", valid_image, -1),
        ("Train", valid_image, 7),
        ("a/b=c", valid_image, 8),
        ("a/b=c", valid_image, 8),
    ]
    rows += [
        ("train", image, 0)
        for image in (None, [], valid_image[:1024], valid_image[1:], [*valid_image, 0])
    ]
    rows += [("train", [*valid_image[1:], value], 0) for value in (None, -1, 256)]
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(1).sample(range(-50, 10_000), len(rows) - 2),
    ]
    return [
        (record_id, 1, split, at(record_id % 3 * 4.5), image, label)
        for record_id, (split, image, label) in zip(ids, rows)
    ]


def _job_run_rows() -> list[tuple]:
    return [
        (1, at(10), "predict", "rf", None, "test", 32, None, None, None, "a"),
        (
            2,
            at(9.999999),
            "predict",
            "rf",
            "hog",
            "test",
            1,
            "int",
            "rgb",
            "nearest",
            "a",
        ),
        (3, at(-1), "predict", "svm", "lbp", "valid", 0, "Int", "gray", "cubic", "a"),
        (4, at(100), "predict", "RF", "HOG", "test", -5, "", " rgb", "bilinear ", "A"),
        (5, at(100), "predict", None, "sift", None, None, None, None, None, None),
        (6, at(100), "Predict", "svm", None, "elsewhere", 8, None, None, None, ""),
        (7, at(10**7), "predict", "rf", None, "test", 8, None, None, None, "a"),
        (
            8,
            at(100),
            None,
            "rf",
            None,
            "007",
            8,
            "categorical",
            "grayscale",
            "bilinear",
            " ",
        ),
    ]


def _model_save_rows() -> list[tuple]:
    saves = [(i, 50, i, at(i // 2), "a", i or None) for i in range(60)]
    saves += [
        (-1, 51, 0, at(900), "a", None),
        (70, 52, 0, at(5), "a ", 3),
        (71, 52, 1, at(101), "A", 3),
    ]
    return saves[::-1] + saves[::7]


def _prediction_log_rows() -> list[tuple]:
    rng = random.Random(2)
    batches_by_run = {
        1: [1, 2, 4, 6],
        3: [4, 7, 11],
        4: [-3, 0, 70_000, _MAX_INT],
        5: [0, 1],
        6: [-1],
        8: [3],
        99: [2],
    }
    predictions = [
        (
            run,
            batch,
            rng.choice([0, 1, 1, 3, -1, None]),
            rng.choice([0, 1, 1, 2, 9, None]),
        )
        for run, batch_numbers in batches_by_run.items()
        for batch in batch_numbers
        for _ in range(9)
    ]
    predictions += [(run, 0, label, label) for run in (2, 7) for label in (0, 1)]
    predictions += [(20, 0, label, 4) for label in (0, 0, 1)] + [
        (21, 0, None, 1),
        (22, _MAX_INT, 1, 1),
    ]
    rows = [
        (i, run, batch, at(i), *classes)
        for i, (run, batch, *classes) in enumerate(predictions)
    ]
    return rows + rows[::3] + rows[:1] * 40
