"""Domain transformations for the patron tables: cleaning, histories, features and audits."""
