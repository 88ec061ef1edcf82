"""Feature scaling, clustering, gradient-boosted trees and hyperparameter tuning with MLlib."""
