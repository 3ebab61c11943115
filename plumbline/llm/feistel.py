"""A keyed permutation of the integers in [0, size), for any size."""

import hashlib
import math

_ROUNDS = 10


class FeistelCipher:
    """A balanced Feistel network on pairs of digits in base ceil(sqrt(size)), with cycle walking.

    See Black and Rogaway (2002). The round function is keyed BLAKE2b, and each combination of
    `tweak` and `size` selects an independent permutation.
    """

    def __init__(self, key: bytes):
        if len(key) < 16:
            raise ValueError("the key must have at least 16 bytes")
        self._key = hashlib.blake2b(key).digest()

    def permute(self, value: int, size: int, tweak: str, backward: bool = False) -> int:
        base = math.isqrt(size - 1) + 1
        keyed_hasher = hashlib.blake2b(f"{tweak}:{size}:".encode(), key=self._key)

        def round_function(round_idx: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(f"{round_idx}:{half}".encode())
            return int.from_bytes(hasher.digest(), "big")

        while True:
            left, right = divmod(value, base)
            if backward:
                for round_idx in reversed(range(_ROUNDS)):
                    left, right = (right - round_function(round_idx, left)) % base, left
            else:
                for round_idx in range(_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % base,
                    )
            value = left * base + right
            if value < size:
                return value
