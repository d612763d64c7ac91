"""Operations for preparing training text at scale, each a DataFrame function."""
