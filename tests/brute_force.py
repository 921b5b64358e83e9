"""Naive single-machine reference implementations of the library's Spark computations."""

import csv
import io

import numpy as np
import pandas as pd

_NULLS = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL", "None"}


def read_csv(content: bytes) -> tuple[list[str], list[dict]]:
    """Parse with Python's CSV reader; return distinct column names and non-null values per row."""
    lines = io.StringIO(content.decode("latin-1"), newline="\n").readlines()
    reader = csv.reader(lines)
    records = []
    consumed = 0
    for record in reader:
        if "".join(lines[consumed : reader.line_num]).strip(" \t\r\n"):
            records.append(record)
        consumed = reader.line_num
    header, *body = records or [[]]
    indices = {name: header.index(name) for name in header if name}
    return list(indices), [
        {
            name: row[i]
            for name, i in indices.items()
            if i < len(row) and row[i] not in _NULLS
        }
        for row in body
    ]


def design_matrix(
    df: pd.DataFrame, train_df: pd.DataFrame, features, categories=("division",)
) -> np.ndarray:
    """Standardize features and one-hot encode categories, fitting both on `train_df`."""
    features = list(features)
    scale = train_df[features].std(ddof=0).where(train_df[features].nunique() > 1, 1)
    blocks = [((df[features] - train_df[features].mean()) / scale).to_numpy()]
    for column in categories:
        levels = sorted(set(train_df[column]), key=lambda name: (name is None, name))
        blocks.append(
            np.array([[x == level for level in levels] for x in df[column]], float)
        )
    return np.hstack(blocks)


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    return len(labels) / (len(set(labels)) * np.bincount(labels)[labels])


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_probabilities(
    test_df: pd.DataFrame, train_df: pd.DataFrame, features, categories=("division",)
) -> np.ndarray:
    """Predict with class-weighted, L2-regularized softmax regression fit by full Newton steps."""
    x_train, x_test = (
        np.column_stack(
            [design_matrix(df, train_df, features, categories), np.ones(len(df))]
        )
        for df in (train_df, test_df)
    )
    labels = train_df["label"].to_numpy()
    weights = balanced_weights(labels)
    penalty = np.append(np.ones(x_train.shape[1] - 1), 0)
    coefs = np.zeros((3, x_train.shape[1]))
    for _ in range(12):
        p = softmax(x_train @ coefs.T)
        gradient = ((p - np.eye(3)[labels]).T * weights) @ x_train + penalty * coefs
        curvature = [
            [weights * p[:, a] * ((a == b) - p[:, b]) for b in range(3)]
            for a in range(3)
        ]
        hessian = np.block(
            [[(x_train.T * h) @ x_train for h in row] for row in curvature]
        )
        hessian += np.diag(np.tile(penalty, 3))
        coefs -= np.linalg.lstsq(hessian, gradient.ravel(), 1e-12)[0].reshape(
            coefs.shape
        )
    return softmax(x_test @ coefs.T)


def svm_margins(test_df: pd.DataFrame, train_df: pd.DataFrame, features) -> np.ndarray:
    """Return the three one-vs-one margins of an exact RBF-kernel SVM solved in the dual."""
    x_train, x_test = (
        design_matrix(df, train_df, features) for df in (train_df, test_df)
    )
    gamma = 1 / (x_train.shape[1] * x_train.var())
    labels = train_df["label"].to_numpy()

    def rbf_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.exp(
            gamma * (2 * a @ b.T - (a**2).sum(axis=1)[:, None] - (b**2).sum(axis=1))
        )

    margins = []
    for pair in [(0, 1), (0, 2), (1, 2)]:
        mask = np.isin(labels, pair)
        signs = np.where(labels[mask] == pair[0], 1.0, -1.0)
        bounds = signs * balanced_weights(labels)[mask]
        duals, intercept = _solve_dual(
            rbf_kernel(x_train[mask], x_train[mask]), signs, bounds
        )
        margins.append(rbf_kernel(x_test, x_train[mask]) @ duals + intercept)
    return np.column_stack(margins)


def _solve_dual(kernel: np.ndarray, signs: np.ndarray, bounds: np.ndarray):
    low = np.minimum(bounds, 0)
    high = np.maximum(bounds, 0)
    duals = np.zeros(len(signs))
    gradient = signs.copy()
    while True:
        i = np.where(duals < high, gradient, -np.inf).argmax()
        j = np.where(duals > low, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return duals, (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * kernel[i, j], 1e-12)
        step = min(unclipped_step, high[i] - duals[i], duals[j] - low[j])
        duals[[i, j]] += step, -step
        gradient -= step * (kernel[i] - kernel[j])


def predict_by_majority_vote(margins: np.ndarray) -> np.ndarray:
    votes = np.where(margins > 0, [0, 0, 1], [1, 2, 2])
    return np.array([np.bincount(row, minlength=3).argmax() for row in votes])


def boosted_probabilities(
    train_df: pd.DataFrame,
    features,
    n_rounds: int,
    max_depth: int,
    learning_rate: float,
) -> np.ndarray:
    """Return in-sample probabilities from exact greedy second-order boosting without sampling."""
    x_train = design_matrix(train_df, train_df, features)
    labels = train_df["label"].to_numpy()

    def fit_predict_tree(
        mask: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int
    ) -> np.ndarray:
        def score_node(node_mask: np.ndarray) -> float:
            return g[node_mask].sum() ** 2 / (h[node_mask].sum() + 1)

        left_masks = [
            mask & (x <= threshold) for x in x_train.T for threshold in set(x[mask])
        ]
        splits = (
            [(left, mask & ~left) for left in left_masks] if depth < max_depth else []
        )
        valid_splits = [
            split for split in splits if min(h[child].sum() for child in split) >= 1
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=None
        )
        if best_split is None or sum(map(score_node, best_split)) <= score_node(mask):
            return mask * -g[mask].sum() / (h[mask].sum() + 1)
        return sum(fit_predict_tree(child, g, h, depth + 1) for child in best_split)

    logits = np.zeros((len(labels), 3))
    root_mask = np.ones(len(labels), bool)
    for _ in range(n_rounds):
        for label, p in enumerate(softmax(logits).T):
            grad = p - (labels == label)
            hess = 2 * p * (1 - p)
            logits[:, label] += learning_rate * fit_predict_tree(
                root_mask, grad, hess, depth=0
            )
    return softmax(logits)


def scores(labels: np.ndarray, probabilities: np.ndarray) -> list[float]:
    """Return accuracy, macro F1 and weighted F1 of the argmax predictions, plus log loss."""
    predicted = probabilities.argmax(axis=1)
    classes = sorted({*labels, *predicted})
    support = [(labels == label).sum() for label in classes]
    f1 = [
        2
        * ((labels == label) & (predicted == label)).sum()
        / (n + (predicted == label).sum())
        for label, n in zip(classes, support)
    ]
    loss = -np.log(probabilities[np.arange(len(labels)), labels].clip(2**-52)).mean()
    metrics = [
        (labels == predicted).mean(),
        np.mean(f1),
        np.average(f1, weights=support),
        loss,
    ]
    return [float(metric) for metric in metrics]
