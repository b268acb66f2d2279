"""Topic modelling of Chinese and Latin-script text on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from topicloom.lda.corpus import Corpus
from topicloom.lda.inference import fold_in, infer_mixtures
from topicloom.lda.model import ModelError, TopicModel
from topicloom.lda.persistence import load_model, save_model
from topicloom.lda.settings import LdaSettings
from topicloom.lda.training import train
from topicloom.operators.analysis import Analyzer
from topicloom.operators.topics import top_documents, top_terms
from topicloom.operators.word_sets import Lexicon
from topicloom.plans.prediction import predict
from topicloom.runtime.session import build_session
from topicloom.runtime.storage import materialize
from topicloom.sources.word_lists import read_word_files

__version__ = "0.1.0"
__all__ = [
    "Analyzer",
    "Corpus",
    "LdaSettings",
    "Lexicon",
    "ModelError",
    "TopicModel",
    "build_session",
    "fold_in",
    "infer_mixtures",
    "load_model",
    "materialize",
    "predict",
    "read_word_files",
    "save_model",
    "top_documents",
    "top_terms",
    "train",
]

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
