WITH episodes AS (@collapse_episodes)
@baselines_of(episodes)
