"""Writers for post stores, snapshot stores and retention."""
