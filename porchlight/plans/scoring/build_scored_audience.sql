FROM {{join_scores}}
