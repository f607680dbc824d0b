"""Writers: the raw zone, the versioned warehouse and relational databases."""
