"""The customer feature mart: cleansing, features, history, incremental updates and audits."""
