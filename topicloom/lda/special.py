"""Log-gamma, digamma and trigamma functions for arrays of positive numbers.

Each shifts its argument up with a recurrence relation and then applies Stirling's series.
"""

from __future__ import annotations

import math

import numpy as np

_RECURRENCE_SHIFT = 8


def digamma(x: np.ndarray) -> np.ndarray:
    correction = 1 / x
    for i in range(1, _RECURRENCE_SHIFT):
        correction += 1 / (x + i)
    x = x + _RECURRENCE_SHIFT
    s = (1 / x) ** 2
    series = s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s * (1 / 240 - s / 132))))
    return np.log(x) - 0.5 / x - series - correction


def trigamma(x: np.ndarray) -> np.ndarray:
    correction = sum((1 / (x + i)) ** 2 for i in range(_RECURRENCE_SHIFT))
    x = x + _RECURRENCE_SHIFT
    s = (1 / x) ** 2
    series = s * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s * (1 / 30 - s * 5 / 66))))
    return (1 + 0.5 / x + series) / x + correction


def log_gamma(x: np.ndarray) -> np.ndarray:
    # Divide each recurrence factor by the shifted argument so the product cannot overflow.
    correction = x / (x + _RECURRENCE_SHIFT)
    for i in range(1, _RECURRENCE_SHIFT):
        correction = correction * ((x + i) / (x + _RECURRENCE_SHIFT))
    x = x + _RECURRENCE_SHIFT
    s = (1 / x) ** 2
    series = (1 / 12 - s * (1 / 360 - s * (1 / 1260 - s * (1 / 1680 - s / 1188)))) / x
    log_power = (x - 0.5 - _RECURRENCE_SHIFT) * np.log(x)
    return log_power - x + 0.5 * math.log(2 * math.pi) + series - np.log(correction)
