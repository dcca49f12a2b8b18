"""Operations for building text training corpora: counts, packing, filters and de-duplication."""
