"""Update stored claims, features and the matrix with late claims, and resume interrupted builds."""
