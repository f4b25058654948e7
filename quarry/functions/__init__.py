"""Column expressions shared by the operators.

All are built-in Spark expressions except ``nearest_center``/``nearest_centers``, an
Arrow-batched NumPy kernel (Spark has no built-in nearest-point search over a centre list).
"""
from quarry.functions.numeric import (DECIMAL_NUMBER, euclidean_distance, is_decimal_text,
                                      nearest_center, nearest_centers)
from quarry.functions.formatting import csv_vector_line, fixed_width_line, pair_line

__all__ = [
    
    "DECIMAL_NUMBER", "euclidean_distance", "is_decimal_text", "nearest_center", "nearest_centers",
    "csv_vector_line", "fixed_width_line", "pair_line",
]
