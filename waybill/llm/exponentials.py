"""Fast ``exp`` approximations for float32 arrays, using arithmetic that vectorizes on any CPU.

NumPy's ``exp`` is not vectorized on ARM, where it is the most expensive part of a softmax.
These functions write ``x / ln 2`` into a float's bits (Schraudolph, 1999), with the integer part in
the exponent and the fractional part in the mantissa. Inputs must be in ``[-LIMIT, LIMIT]``.
Where NumPy does vectorize ``exp``, as on x86, it is several times faster than :func:`close_exp`.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.polynomial import Chebyshev, Polynomial

LIMIT = 60

_MANTISSA_BITS = 23
_BITS_OF_ONE = 127 << _MANTISSA_BITS

# Polynomial approximation of 2^f for a fixed-point fraction f; highest-degree coefficient first.
_EXP2_APPROXIMATION = Chebyshev.interpolate(
    lambda f: 2 ** (f / 2**_MANTISSA_BITS), 4, [0, 2**_MANTISSA_BITS]
)
_COEFFICIENTS = _EXP2_APPROXIMATION.convert(kind=Polynomial).coef[::-1].tolist()


def _to_fixed_point_exponent(values: np.ndarray) -> np.ndarray:
    """Return x / ln 2 in fixed point with ``_MANTISSA_BITS`` fractional bits."""
    return (values * (2**_MANTISSA_BITS / log(2))).astype(np.int32)


def rough_exp(values: np.ndarray) -> np.ndarray:
    """Approximate e^x by linear interpolation between powers of two, up to 6.2% too high."""
    bits = _to_fixed_point_exponent(values)
    bits += _BITS_OF_ONE
    return bits.view(np.float32)


def close_exp(values: np.ndarray) -> np.ndarray:
    """Approximate e^x with a relative error of at most 1e-5."""
    bits = _to_fixed_point_exponent(values)
    fraction_bits = bits & (2**_MANTISSA_BITS - 1)
    bits -= fraction_bits
    fraction = fraction_bits.astype(np.float32)
    leading, *middle, constant = _COEFFICIENTS
    mantissa = fraction * leading
    for coefficient in middle:
        mantissa += coefficient
        mantissa *= fraction
    mantissa += constant
    bits += mantissa.view(np.int32)
    return bits.view(np.float32)


def select_exp_function() -> Callable[[np.ndarray], np.ndarray]:
    """Return NumPy's ``exp`` if it is vectorized on this CPU, otherwise :func:`close_exp`."""
    loops = opt_func_info("^exp$", "float32").get("exp", {}).values()
    return (
        close_exp
        if all(loop["current"].startswith("baseline") for loop in loops)
        else np.exp
    )
