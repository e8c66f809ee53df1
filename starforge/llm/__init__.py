"""Operations for preparing large text corpora: deduplication, filtering, balancing and encoding."""
