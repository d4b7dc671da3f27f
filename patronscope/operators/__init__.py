"""Generic DataFrame operators, parameterized by column and independent of the patron schema."""
