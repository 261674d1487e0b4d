from bookend.plans import links
from tests.support.model import group_by
from tests.support.results import assert_rows, job


class LinkGraph:
    def __init__(self, logs):
        edges = {(req.booking, req.caller) for req in logs.requests if req.caller}
        self.by_booking = group_by(edges, lambda edge: edge[0])
        self.by_caller = group_by(edges, lambda edge: edge[1])

    def hops_from(self, start):
        hops, queue = {start: 0}, [start]
        for booking in queue:
            for _, correlation_id in self.by_booking[booking]:
                for neighbour, _ in self.by_caller[correlation_id]:
                    if neighbour not in hops:
                        hops[neighbour] = hops[booking] + 1
                        queue.append(neighbour)
        return hops


@job(links.linked_payment_groups)
def test_payment_groups_are_connected_components(logs, result):
    graph, expected = LinkGraph(logs), {}
    for booking in sorted(logs.requested):
        if booking not in expected and len(component := graph.hops_from(booking)) > 1:
            expected |= {
                member: (member, booking, len(component)) for member in component
            }
    assert_rows(result, expected.values())


@job(links.misrouting_reach)
def test_each_reachable_booking_maps_to_nearest_misrouted_booking(logs, result):
    id_pairs = [{r.key, r.body_id} for r in logs.responses]
    misrouted = set().union(*(pair for pair in id_pairs if len(pair - {None}) == 2))
    graph = LinkGraph(logs)
    paths = [
        (booking, hops, source)
        for source in misrouted & logs.requested
        for booking, hops in graph.hops_from(source).items()
    ]
    assert_rows(result, map(min, group_by(paths, lambda path: path[0]).values()))
