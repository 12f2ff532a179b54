"""NumPy reference implementations used to verify the distributed algorithms."""

import numpy as np


def r_squared(actual, predicted) -> float:
    return 1 - np.sum((actual - predicted) ** 2) / np.sum(
        (actual - np.mean(actual)) ** 2
    )


def elastic_net(
    x, y, reg_param: float, l1_ratio: float = 0.0
) -> tuple[np.ndarray, float]:
    """Fit coefficients and intercept by coordinate descent, scaling the L2 term by the label's standard deviation."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    xy_cov = centred.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(2000):
        for j in range(len(weights)):
            residual_cov = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            soft_thresholded = np.sign(residual_cov) * max(
                abs(residual_cov) - reg_param * l1_ratio, 0
            )
            weights[j] = soft_thresholded / (
                gram[j, j] + reg_param * (1 - l1_ratio) / y.std()
            )
    return weights, y.mean() - x.mean(axis=0) @ weights


def log_loss(labels, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def min_log_loss(x, labels) -> float:
    """Fit a logistic regression with Newton's method and return its log loss."""
    x = np.column_stack([x, np.ones(len(x))])
    labels = np.asarray(labels)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (p - labels))
    return log_loss(labels, 1 / (1 + np.exp(-x @ weights)))


def roc_auc(is_positive, scores) -> float:
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores)
    return (
        np.mean(np.sign(scores[is_positive, None] - scores[None, ~is_positive]) + 1) / 2
    )


def weighted_f1(actual, predicted) -> float:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    total = 0.0
    for label in set(actual):
        is_actual = actual == label
        is_predicted = predicted == label
        total += (
            is_actual.mean()
            * 2
            * np.sum(is_actual & is_predicted)
            / (is_actual.sum() + is_predicted.sum())
        )
    return total


def squared_distances(points, other_points) -> np.ndarray:
    return sum(
        (points[:, None, axis] - other_points[None, :, axis]) ** 2
        for axis in range(points.shape[1])
    )


def silhouette_scores(points, labels) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise squared distances."""
    labels = np.asarray(labels)
    cluster_masks = {label: labels == label for label in set(labels)}
    scores = np.zeros(len(points))
    for i, distances in enumerate(squared_distances(points, points)):
        same_cluster = cluster_masks[labels[i]]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[mask].mean()
                for label, mask in cluster_masks.items()
                if label != labels[i]
            )
            scores[i] = 0 if a == b else (b - a) / max(a, b)
    return scores


def distances_to_centroids(points, labels) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    unique_labels, cluster_idx = np.unique(labels, return_inverse=True)
    distances = squared_distances(
        points,
        np.array(
            [points[cluster_idx == n].mean(axis=0) for n in range(len(unique_labels))]
        ),
    )
    return distances[np.arange(len(points)), cluster_idx], distances.min(axis=1)


def best_wcss(points, k: int, restarts: int = 40) -> float:
    """Return the lowest within-cluster sum of squares over `restarts` runs of k-means++."""
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            min_distances = squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=min_distances / min_distances.sum())
                    ],
                ]
            )
        for _ in range(40):
            labels = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best = min(best, distances_to_centroids(points, labels)[0].sum())
    return best
