"""Models trained on ratings and questions: clustering, imputation, question routing and downgrade prediction."""
