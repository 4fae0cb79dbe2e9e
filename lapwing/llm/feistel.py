"""A keyed permutation of mixed-radix numbers, implemented as a Spark SQL expression."""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from lapwing.llm.documents import bind

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating Feistel network whose round function is a keyed SHA-256.

    Each round shifts half of the digits, each modulo its own radix, by a hash of the other half.
    The mapping is therefore format-preserving and bijective.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, values: Column, radices: Column, tweak: str) -> Column:
        """Map an array of at least two digits to one of equal length, with each in [0, radix).

        Each combination of `tweak` and `radices` selects a different permutation.
        """
        derived_key = hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest()
        first_round, last_round, sign = (
            (ROUNDS, 1, -1) if self.inverse else (1, ROUNDS, 1)
        )

        def run_rounds(radices: Column) -> Column:
            def apply_round(state: Column, round_number: Column) -> Column:
                def is_active(pos: Column) -> Column:
                    return (pos + round_number) % 2 == 0

                def shift_active_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, pos: Column) -> Column:
                        offset = pmod(xxhash64(digest, pos), radices[pos]).cast("int")
                        shifted = pmod(digit + sign * offset, radices[pos])
                        return when(is_active(pos), shifted).otherwise(digit)

                    return transform(state, shift_digit)

                fixed_digits = F.filter(state, lambda _, pos: ~is_active(pos))
                message = concat(array(round_number), radices, fixed_digits).cast(
                    "array<string>"
                )
                return bind(
                    sha2(concat_ws(",", lit(derived_key), message), 256),
                    shift_active_digits,
                )

            rounds = sequence(lit(first_round), lit(last_round))
            return aggregate(rounds, values.cast("array<int>"), apply_round)

        return bind(radices, run_rounds)
