"""Build the files for a minimal ONNX text classifier whose logits are the mean weights of the input tokens.

The graph is encoded field by field in the protobuf wire format to avoid a dependency on the ``onnx`` package.
"""

import json
from collections.abc import Mapping, Sequence

import numpy as np
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

FLOAT_TENSOR, INT64_TENSOR = 1, 7
INT_ATTRIBUTE, INTS_ATTRIBUTE = 2, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    op_type: str, inputs: Sequence[str], output: str, **attributes: int | list[int]
) -> bytes:
    def encode_attribute(name: str, value: int | list[int]) -> bytes:
        if isinstance(value, int):
            return _encode_message((1, name), (3, value), (20, INT_ATTRIBUTE))
        return _encode_message(
            (1, name), *((8, item) for item in value), (20, INTS_ATTRIBUTE)
        )

    attribute_fields = (
        (5, encode_attribute(*attribute)) for attribute in attributes.items()
    )
    return _encode_message(
        *((1, name) for name in inputs), (2, output), (4, op_type), *attribute_fields
    )


def _encode_value_info(name: str, tensor_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, tensor_type)))))
    )


def classifier_files(
    weights: Mapping[str, Sequence[float]], labels: Sequence[str]
) -> dict[str, bytes]:
    """Return the model directory's contents by file name. ``weights`` maps each token to logits in ``labels`` order."""
    weight_matrix = np.array([[0.0] * len(labels), *weights.values()], dtype="<f4")
    nodes = [
        _encode_node("Gather", ["table", "input_ids"], "weights"),
        _encode_node("ReduceSum", ["weights"], "sums", axes=[1], keepdims=0),
        _encode_node("Cast", ["attention_mask"], "mask", to=FLOAT_TENSOR),
        _encode_node("ReduceSum", ["mask"], "lengths", axes=[1], keepdims=1),
        _encode_node("Div", ["sums", "lengths"], "logits"),
    ]
    graph = _encode_message(
        *((1, node) for node in nodes),
        (2, "mean_weights"),
        (
            5,
            _encode_message(
                *((1, size) for size in weight_matrix.shape),
                (2, FLOAT_TENSOR),
                (8, "table"),
                (9, weight_matrix.tobytes()),
            ),
        ),
        (11, _encode_value_info("input_ids", INT64_TENSOR)),
        (11, _encode_value_info("attention_mask", INT64_TENSOR)),
        (12, _encode_value_info("logits", FLOAT_TENSOR)),
    )
    tokenizer = Tokenizer(
        WordLevel(
            {token: i for i, token in enumerate(["[UNK]", *weights])}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = WhitespaceSplit()
    return {
        "model.onnx": _encode_message(
            (1, 6), (7, graph), (8, _encode_message((2, 11)))
        ),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps({"id2label": dict(enumerate(labels))}).encode(),
    }
