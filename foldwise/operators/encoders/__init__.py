"""Categorical encoders with ``fit``, ``transform`` and ``fit_transform``."""

from foldwise.operators.encoders.base import Encoder, NotFittedError
from foldwise.operators.encoders.label import LabelEncoder, fit_fold_maps
from foldwise.operators.encoders.levels import (
    CategoryIndexer,
    ContrastEncoder,
    OrdinalEncoder,
)
from foldwise.operators.encoders.one_hot import BooleanOneHotEncoder, OneHotEncoder
from foldwise.operators.encoders.registry import (
    ENCODER_NAMES,
    MixedEncoder,
    make_encoder,
)

__all__ = [
    "ENCODER_NAMES",
    "BooleanOneHotEncoder",
    "CategoryIndexer",
    "ContrastEncoder",
    "Encoder",
    "LabelEncoder",
    "MixedEncoder",
    "NotFittedError",
    "OneHotEncoder",
    "OrdinalEncoder",
    "fit_fold_maps",
    "make_encoder",
]
