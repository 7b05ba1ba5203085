"""Naive pandas reference implementation of the price model, with explicit one-hot encoding."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.helpers import run_reference_sql


def load_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Load the train and test splits with DuckDB, including `fold` and `log_price`."""
    df = run_reference_sql(data_dir, "sided_listings").to_pandas()
    return df[df.side == "train"], df[df.side == "test"]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def features(
    df: pd.DataFrame, train: pd.DataFrame, smoothing: float = 10
) -> pd.DataFrame:
    matrix = df[["year", "kms_driven"]].astype(float)
    price = train.price.astype(float)
    for name in ("company", "model"):
        groups = price.groupby(train[name])
        encodings = (groups.sum() + smoothing * price.mean()) / (
            groups.size() + smoothing
        )
        matrix[f"{name}_encoded"] = [
            encodings.get(value, price.mean()) for value in df[name]
        ]
    for fuel in sorted(set(train.fuel_type)):
        matrix[f"fuel_{fuel}"] = (df.fuel_type == fuel).astype(float)
    return matrix


@dataclass
class Fit:
    intercept: float
    weights: pd.Series

    def predict(self, matrix: pd.DataFrame) -> pd.Series:
        return self.intercept + matrix[self.weights.index] @ self.weights

    def terms(self) -> dict[str, float]:
        return {"intercept": self.intercept, **self.weights}


def fit_least_squares(matrix: pd.DataFrame, target: pd.Series, weights=None) -> Fit:
    """Return the minimum-norm least squares fit on mean-centred features."""
    weights = np.ones(len(matrix)) if weights is None else np.asarray(weights)
    x_mean = np.average(matrix, axis=0, weights=weights)
    y_mean = np.average(target, weights=weights)
    sqrt_w = np.sqrt(weights)
    x = (matrix - x_mean).to_numpy() * sqrt_w[:, None]
    y = (target - y_mean).to_numpy() * sqrt_w
    coefficients = np.linalg.lstsq(x, y, rcond=1e-12)[0]
    return Fit(y_mean - x_mean @ coefficients, pd.Series(coefficients, matrix.columns))


def r2(actual: pd.Series, predicted: pd.Series) -> float:
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


def cross_val_predict(train: pd.DataFrame, smoothing: float) -> pd.DataFrame:
    """Return the training rows with out-of-fold predictions in `fitted` and `predicted`."""
    fold_predictions = []
    for fold, holdout in train.groupby("fold"):
        fold_train = train[train.fold != fold]
        fit = fit_least_squares(
            features(fold_train, fold_train, smoothing), fold_train.log_price
        )
        fitted = fit.predict(features(holdout, fold_train, smoothing))
        fold_predictions.append(
            holdout.assign(fitted=fitted, predicted=np.expm1(fitted))
        )
    return pd.concat(fold_predictions)
