"""Column builders shared by operators and jobs."""

from .columns import (bands, col_of, email_is_bad, hash_bucket, is_held_out, normalised,
                      typed_literal, within_bounds)

__all__ = ["bands", "col_of", "email_is_bad", "hash_bucket", "is_held_out", "normalised",
           "typed_literal", "within_bounds"]
