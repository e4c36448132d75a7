"""Job options, validated before any data is read."""

from collections.abc import Collection
from dataclasses import dataclass

# Allowed values for each option.
RUN_MODES = ("train", "predict")
MODEL_KINDS = ("rf", "svm")
LABEL_MODES = ("int", "binary", "categorical")
COLOR_MODES = ("rgb", "grayscale")
INTERPOLATIONS = ("nearest", "bilinear")

IMAGE_SIDE = 32
BATCH_SIZE = 32
BATCH_SECONDS = 5
# Maximum stored bytes read per micro-batch. Limits how much data is cached and how much is reprocessed on failure.
BYTES_PER_TRIGGER = 8 << 30
IDLE_LIMIT = 3
SEED = 42
DEFAULT_EXTRACTOR = "hog"


def require_choice(name: str, value: object, choices: Collection) -> None:
    if value not in choices:
        raise ValueError(
            f"{name} is {value!r}; expected one of {', '.join(map(repr, choices))}"
        )


def require_positive(name: str, value: float | None) -> None:
    if value is None or value <= 0:
        raise ValueError(f"{name} is {value!r}; expected a positive number")


@dataclass(frozen=True)
class LoaderOptions:
    """Options for loading image files as tensors. Set ``label_mode`` to None to load images without labels."""

    label_mode: str | None = "int"
    color_mode: str = "rgb"
    interpolation: str = "bilinear"
    width: int = IMAGE_SIDE
    height: int = IMAGE_SIDE

    def __post_init__(self):
        require_choice("label_mode", self.label_mode, (*LABEL_MODES, None))
        require_choice("color_mode", self.color_mode, COLOR_MODES)
        require_choice("interpolation", self.interpolation, INTERPOLATIONS)
        require_positive("width", self.width)
        require_positive("height", self.height)

    @property
    def n_values(self) -> int:
        """The length of a flattened tensor."""
        return self.height * self.width * (3 if self.color_mode == "rgb" else 1)
