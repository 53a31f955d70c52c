"""The inverse of a square matrix held as blocks, one row per block.

A block is ``i, j`` (its place among the blocks), ``height, width`` and ``cells`` (its values row by
row as 64-bit floats); blocks of zeros may be missing. No task sees more than four blocks at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir

SCHEMA = "i int, j int, height int, width int, cells binary"


def from_cells(cells: DataFrame) -> DataFrame:
    """Blocks from single cells: ``i, j, height, width, row, col, value``; cells named twice add up."""
    def fill(part: pd.DataFrame) -> pd.DataFrame:
        i, j, height, width = (int(part[c].iloc[0]) for c in ("i", "j", "height", "width"))
        block = np.zeros((height, width))
        np.add.at(block, (part["row"].to_numpy(), part["col"].to_numpy()), part["value"].to_numpy())
        return _row(i, j, block)

    return cells.groupBy("i", "j").applyInPandas(fill, SCHEMA)


def _row(i: int, j: int, block: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"i": [i], "j": [j], "height": [block.shape[0]], "width": [block.shape[1]],
                         "cells": [block.tobytes()]})


def as_matrix(height: int, width: int, cells: bytes) -> np.ndarray:
    return np.frombuffer(cells).reshape(height, width)


def inverse(blocks: DataFrame, count: int) -> DataFrame:
    """The inverse of ``blocks``, which has ``count`` blocks a side, by Gauss-Jordan elimination.

    Each step clears one column of blocks and is checkpointed. Only the blocks on the diagonal are
    inverted, so the matrix has to be one that needs no exchange of blocks, such as I - Q for
    the moves Q between the passing states of a Markov chain.
    """
    checkpoint_dir(blocks.sparkSession)
    for k in range(count):
        blocks = _cleared(blocks, k, count).checkpoint(eager=True)
    return blocks


def _cleared(blocks: DataFrame, k: int, count: int) -> DataFrame:
    """``blocks`` after the step for the pivot at (k, k): each block meets those it is changed by."""
    every = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rest = ["height", "width", "cells"]
    pivot = blocks.where((F.col("i") == k) & (F.col("j") == k))
    beside = blocks.where((F.col("i") != k) & (F.col("j") == k)).select("i", every.alias("j"), *rest)
    above = blocks.where((F.col("i") == k) & (F.col("j") != k)).select(every.alias("i"), "j", *rest)
    spread = pivot.select(every.alias("i"), *rest).select("i", every.alias("j"), *rest)
    sent = (blocks.withColumn("part", F.lit("own"))
            .union(beside.where(F.col("j") != k).withColumn("part", F.lit("beside")))
            .union(above.where(F.col("i") != k).withColumn("part", F.lit("above")))
            .union(spread.withColumn("part", F.lit("pivot"))))

    def step(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        i, j = (int(x) for x in key)
        found = {p.part: as_matrix(p.height, p.width, p.cells) for p in parts.itertuples()}
        own, pivot = found.get("own"), found["pivot"]
        if i == k and j == k:
            return _row(i, j, np.linalg.inv(pivot))
        if i == k and own is not None:
            return _row(i, j, np.linalg.solve(pivot, own))
        if j == k and own is not None:
            return _row(i, j, -np.linalg.solve(pivot.T, own.T).T)
        if "beside" in found and "above" in found:
            change = found["beside"] @ np.linalg.solve(pivot, found["above"])
            return _row(i, j, -change if own is None else own - change)
        return parts.loc[parts["part"] == "own", ["i", "j", *rest]]

    return sent.groupBy("i", "j").applyInPandas(step, SCHEMA)
