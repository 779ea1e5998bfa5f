"""Generic DataFrame and table operators, independent of business domains such as clients or sales."""
