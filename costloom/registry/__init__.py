"""Model registry: training run ranking, model versions, the promotion gate and aliases."""
