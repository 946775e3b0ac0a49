"""Models for headcount imputation, link prediction, entity resolution and job title clustering."""
