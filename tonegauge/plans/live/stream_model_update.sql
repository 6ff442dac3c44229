FROM ${train_naive_bayes}
