"""Binary classifiers based on Gini impurity: pruned decision trees and random forests."""
