"""Adapters that expose pretrained language models as tone models for the ``Scorer``.

Spark chunks and distributes the text; each task loads the model once and runs inference on small batches of chunks.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from filingtone.layout import LABELS, MODELS
from filingtone.operators.scoring import Scorer

MAX_MODEL_TOKENS = 512

# Takes n texts and returns an n x 3 array of logits, with columns in LABELS order.
Predictor = Callable[[list[str]], np.ndarray]

# Maps the usual inputs of an exported classifier to the tokenizer encoding attributes that supply them.
_ENCODING_FIELDS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


def batch_model(
    load_predictor: Callable[[], Predictor], batch_size: int = 32
) -> Callable[[Column], Column]:
    """Build a tone model for any runtime. ``load_predictor`` runs on the executors, so the model is never pickled."""

    @pandas_udf("array<double>")
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        predict = load_predictor()
        for texts in batches:
            outputs = (
                predict(texts.iloc[i : i + batch_size].tolist())
                for i in range(0, len(texts), batch_size)
            )
            yield pd.Series(
                [row for output in outputs for row in np.asarray(output, dtype=float)],
                dtype=object,
            )

    return logits


def onnx_model(
    model_dir: str,
    max_tokens: int = MAX_MODEL_TOKENS,
    batch_size: int = 32,
    providers: Sequence[str] = ("CPUExecutionProvider",),
) -> Callable[[Column], Column]:
    """Build a tone model from a three-label ONNX sequence classifier, truncating input to ``max_tokens`` model tokens.

    ``model_dir`` is a local path or URI that the executors can read, containing ``model.onnx``, ``tokenizer.json``
    and a ``config.json`` whose ``id2label`` names the outputs. Requires ``onnxruntime`` and ``tokenizers``.
    """
    location = (
        model_dir if urlparse(model_dir).scheme else str(Path(model_dir).resolve())
    )

    def load_predictor() -> Predictor:
        import onnxruntime
        from tokenizers import Tokenizer

        file_system, root = FileSystem.from_uri(location)

        def read_bytes(name: str) -> bytes:
            with file_system.open_input_stream(f"{root}/{name}") as file:
                return file.read()

        config = json.loads(read_bytes("config.json"))
        label_to_index = {
            label.lower(): int(index) for index, label in config["id2label"].items()
        }
        output_indices = [label_to_index[label] for label in LABELS]
        tokenizer = Tokenizer.from_buffer(read_bytes("tokenizer.json"))
        tokenizer.enable_truncation(max_tokens)
        tokenizer.enable_padding(pad_id=config.get("pad_token_id") or 0)
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            read_bytes("model.onnx"), options, providers=providers
        )

        def predict(texts: list[str]) -> np.ndarray:
            encodings = tokenizer.encode_batch(texts)
            input_feed = {
                spec.name: np.array(
                    [getattr(e, _ENCODING_FIELDS[spec.name]) for e in encodings],
                    dtype=np.int64,
                )
                for spec in session.get_inputs()
            }
            return session.run(None, input_feed)[0][:, output_indices]

        return predict

    model = batch_model(load_predictor, batch_size)
    model.digest = f"{location}, cut at {max_tokens}"
    return model


def onnx_models(
    models_dir: str, names: Sequence[str] = MODELS
) -> dict[str, Callable[[Column], Column]]:
    """Build an ONNX tone model from each named subdirectory of ``models_dir``."""
    return {name: onnx_model(f"{models_dir}/{name}") for name in names}


def transformer_tone_scores(sections: DataFrame, models_dir: str) -> DataFrame:
    """Return each chunk's top label and its confidence from both pretrained models in ``models_dir``."""
    scorer = Scorer(flags=None, models=onnx_models(models_dir))
    predictions = scorer.model_verdicts(sections.select("section_id", "section_text"))
    return predictions.select("section_id", "chunk_id", "model_name", "label", "score")
